"""Main text of web pages by tag-path ratios.

Every piece of text has a path of tags from the root. Per path, the amount of text and punctuation
is compared with the number of nodes and links; the ratios are smoothed over neighbouring blocks
and fused into one score, and the paths above a threshold name the content. Tags and names of menus,
adverts, forms or comments lower the score of their paths; the score decides. A page is read once from
start to end, in time that grows with its length however broken it is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import ship_package

# Elements whose content isn't shown as text.
HIDDEN = frozenset("script style noscript template head iframe object svg canvas select option textarea button".split())
# Their content is raw text: a tag or comment inside doesn't count as one.
RAW = frozenset("script style textarea title noscript iframe template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var img wbr br".split()
)
# Elements made for what stands around the content. The header of an article belongs to it.
AROUND = frozenset("nav header footer aside form dialog menu".split())
# Words in class, id or role that mark page furniture and reader comments, alone or beside other words.
FURNITURE = frozenset(
    "ad ads advert advertisement advertising breadcrumb breadcrumbs comment comments contentinfo cookie cookies disqus "
    "footer masthead nav navbar navigation newsletter popup sidebar sponsored subscribe toolbar".split()
)
# These also stand in names of content, as in share-price: they count alone, or where most text is links.
AMBIGUOUS = frozenset(
    "banner consent header menu notice notification promo promoted related replies reply share sharing skip social sponsor widget".split()
)
# Beside one of those words they say how the element is laid out, as in has-sidebar or no-header.
LAYOUT = frozenset("has no with without".split())
# What a path's ratio counts for if a tag or name marks it as furniture.
FURNITURE_WEIGHT = 0.02

_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
_QUOTE_OR_END = re.compile(r"""=\s{0,9}(["'])|>""")
_WORDS = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


@dataclass
class Path:
    """A place in the tree of tag paths: elements of one parent path with the same tag and first name."""

    parent: int
    tag: str
    article: int
    furniture: bool = False
    ambiguous: bool = False
    chars: int = 0
    linked: int = 0
    marks: int = 0
    nodes: int = 0


@dataclass
class Block:
    """Text between two block boundaries, with the path of its block elements."""

    path: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def extract_main_text(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``; columns of these names are replaced.

    Blocks are joined in page order by two line breaks, with single spaces inside. Pages that are
    null, empty or without content have an empty text. Markup may be broken or cut off anywhere.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page or ""))

    others = [F.col(f"`{c}`") for c in pages.columns if c not in ("text", "n_chars")]
    return pages.select(*others, extract(F.col(html_col).cast("string")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def main_text(page: str) -> str:
    """The content blocks of one page."""
    paths, blocks = PageReader(page).read()
    found = [(b, text) for b in blocks if (text := b.text)]
    content = content_paths(paths, found)
    return "\n\n".join(text for b, text in found if content[b.path])


class PageReader:
    """Reads a page into blocks of text and their tag paths, in one pass."""

    def __init__(self, page: str):
        self.page = page
        self.last = {c: page.rfind(c) for c in "<>\"'"}
        self.paths = [Path(-1, "", -1)]
        self.known: dict[tuple[int, str], int] = {}
        self.blocks = [Block(0)]
        # open elements: tag, path, whether its content is hidden
        self.stack: list[tuple[str, int, bool]] = [("", 0, False)]
        self.open_tags: Counter[str] = Counter()
        # open inline elements since each open block element
        self.inline: list[Counter[str]] = [Counter()]

    def read(self) -> tuple[list[Path], list[Block]]:
        page, at = self.page, 0
        while 0 <= at <= self.last["<"]:
            start = page.find("<", at)
            self._add(page[at:start])
            if page.startswith("<!--", start):
                end = page.find("-->", start + 4)
                at = end + 3 if end >= 0 else len(page)
            elif tag := _TAG.match(page, start + 1):
                end = self._tag_end(tag.end())
                if end < 0:
                    return self.paths, self.blocks
                at = self._element(tag[2].lower(), bool(tag[1]), page[tag.end() : end - 1], end)
            elif page[start + 1 : start + 2] in ("!", "?", "/", ""):
                end = page.find(">", start) if start < self.last[">"] else -1
                at = end + 1 if end >= 0 else len(page)
            else:
                self._add("<")
                at = start + 1
        self._add(page[at:])
        return self.paths, self.blocks

    def _tag_end(self, at: int) -> int:
        """Where the tag ends that is open at ``at``; -1 if the page ends before it does."""
        while at <= self.last[">"] and (found := _QUOTE_OR_END.search(self.page, at)):
            if not found[1]:
                return found.end()
            close = self.page.find(found[1], found.end()) if found.end() <= self.last[found[1]] else -1
            if not 0 <= close < self.last[">"]:
                return self.page.find(">", at) + 1
            at = close + 1
        return -1

    def _add(self, text: str) -> None:
        if text and not self.stack[-1][2]:
            self.blocks[-1].parts.append(html.unescape(text))
            if self.open_tags["a"]:
                self.blocks[-1].linked += len(text)

    def _cut(self) -> None:
        path = self.stack[-1][1]
        if self.blocks[-1].parts:
            self.blocks.append(Block(path))
        else:
            self.blocks[-1].path = path

    def _element(self, tag: str, closes: bool, attributes: str, at: int) -> int:
        """Open or close an element whose tag ends at ``at``; returns where to read on."""
        if tag == "br":
            self._add(" ")
        elif closes:
            self._close(tag)
        elif tag in VOID:
            if tag not in INLINE:
                self._cut()
        else:
            if tag not in INLINE:
                self._close_implied(tag)
            self._open(tag, attributes)
            if tag in RAW:  # runs to its own end tag
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(self.page, at)
                self._add(self.page[at : end.start() if end else len(self.page)])
                self._close(tag)
                return end.end() if end else len(self.page)
        return at

    def _open(self, tag: str, attributes: str) -> None:
        path, hidden = self.stack[-1][1], self.stack[-1][2] or tag in HIDDEN
        if tag in INLINE:
            self.inline[-1][tag] += 1
        else:
            path = self._path(path, tag, attributes)
            self.inline.append(Counter())
        self.open_tags[tag] += 1
        self.stack.append((tag, path, hidden))
        if tag not in INLINE:
            self._cut()

    def _path(self, parent: int, tag: str, attributes: str) -> int:
        names = [_WORDS.findall(name) for m in _NAMES.findall(attributes) for name in m.lower().split()]
        key = (parent, ".".join([tag, *(word for words in names for word in words)]))
        if key not in self.known:
            around = self.paths[parent]
            names = [set(words) for words in names if words and LAYOUT.isdisjoint(words)] if tag not in ("html", "body", "main") else []
            marked = any(words & FURNITURE or words <= AMBIGUOUS for words in names)
            furniture = marked or tag in AROUND and not (tag == "header" and around.article >= 0)
            article = around.article if around.article >= 0 else len(self.paths) if tag in ("article", "main") else -1
            ambiguous = around.ambiguous or any(words & AMBIGUOUS for words in names)
            self.known[key] = len(self.paths)
            self.paths.append(Path(parent, tag, article, around.furniture or furniture, ambiguous))
        return self.known[key]

    def _pop(self) -> str:
        tag = self.stack.pop()[0]
        self.open_tags[tag] -= 1
        if tag in INLINE:
            self.inline[-1][tag] -= 1
        else:
            self.inline.pop()
        return tag

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` with all inside it; inline ends don't close blocks."""
        if self.inline[-1][tag] if tag in INLINE else self.open_tags[tag]:
            while self._pop() != tag:
                pass
        if tag not in INLINE:
            self._cut()

    def _close_implied(self, tag: str) -> None:
        """End what a new block ends: open inline elements, a paragraph, and an item of the same kind."""
        while self.stack[-1][0] in INLINE or self.stack[-1][0] == "p" or self.stack[-1][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th"):
            self._pop()


def content_paths(paths: list[Path], found: list[tuple[Block, str]]) -> list[bool]:
    """For each path whether its text is content.

    Text and punctuation are summed per path and divided by the path's nodes, links count against it;
    each block's ratio is averaged with its neighbours'. A path is content from half the mean score on,
    weighted by text outside furniture. So is all else in its container except furniture: its article or
    main element where it has one, else its parent, so that headings and short paragraphs stay with the
    content. So does the title of an element around the container.
    """
    for block, text in found:
        path = paths[block.path]
        path.chars += len(text)
        path.linked += min(block.linked, len(text))
        path.marks += len(_PUNCTUATION.findall(text))
        path.nodes += 1
    furniture = [p.furniture or p.ambiguous and 2 * p.linked > p.chars for p in paths]
    ratios = [(p.chars - p.linked) * (p.nodes + p.marks) / p.nodes**2 if p.nodes else 0.0 for p in paths]
    sums = [0.0] * len(paths)
    for i, (block, _) in enumerate(found):
        near = [b.path for b, _ in found[max(0, i - 1) : i + 2] if paths[b.path].parent == paths[block.path].parent]
        sums[block.path] += sum(ratios[p] for p in near) / len(near)
    scores = [total / max(1, p.nodes) * (FURNITURE_WEIGHT if marked else 1) for total, p, marked in zip(sums, paths, furniture, strict=True)]
    own = [(score, p.chars - p.linked) for score, p, marked in zip(scores, paths, furniture, strict=True) if not marked]
    threshold = 0.5 * sum(score * chars for score, chars in own) / max(1, sum(chars for _, chars in own))
    chosen = [i for i, p in enumerate(paths) if p.nodes and scores[i] >= threshold and (threshold > 0 or not furniture[i])]

    articles = {paths[i].article for i in chosen} - {-1}
    containers = articles or {paths[i].parent if paths[i].parent > 0 else i for i in chosen}
    content, above = [False] * len(paths), set()
    for i in containers:
        while (i := paths[i].parent) > 0 and i not in above:
            above.add(i)
    picked = set(chosen)
    inside = [False] * len(paths)
    for i, p in enumerate(paths):
        inside[i] = i in containers or i > 0 and inside[p.parent]
        title = p.tag == "h1" and p.parent in above and paths[p.parent].tag not in ("body", "html")
        content[i] = inside[i] and (not furniture[i] or i in picked) or title and not furniture[i]
    return content

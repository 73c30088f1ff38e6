"""Chat formatting at token level.

A conversation becomes one sequence of token ids. Each text is encoded on its own, so no token
spans a border, and the ids that mark turns are reserved: no text can produce them. The loss mask
follows from those ids by prefix sums. Control strings that occur in a text are escaped as well,
so the decoded sequence can be read by tools that work on text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.session import ship_package

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
TRAINED_START = "<|im_learn|>"
RESERVED = (START, TRAINED_START, BODY, END)
# Control strings of this template and of other common ones.
CONTROL_STRINGS = (*RESERVED, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_CONTROL = re.compile("|".join(f"{re.escape(c[0])}(\\\\*){re.escape(c[1:])}" for c in CONTROL_STRINGS))


def escape(text: str) -> str:
    """``text`` with one more backslash after the first character of each control string."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return _CONTROL.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


class ChatCodec:
    """Encodes and reads back conversations with a byte-level vocabulary given as ranks."""

    def __init__(self, ranks: bytes):
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        first = max(merges.values()) + 1
        self.start, self.trained_start, self.body, self.end = range(first, first + len(RESERVED))

    def encode(self, turns: list[tuple[str, str]], trained_roles: tuple[str, ...] = ("assistant",)) -> np.ndarray:
        """Token ids of ``(role, text)`` turns: start, role, body, text, end."""
        ids: list[int] = []
        for role, text in turns:
            ids.append(self.trained_start if role in trained_roles else self.start)
            ids += self.encoding.encode_ordinary(escape(role))
            ids.append(self.body)
            ids += self.encoding.encode_ordinary(escape(text))
            ids.append(self.end)
        return np.array(ids, np.int32)

    def loss_mask(self, ids: np.ndarray) -> np.ndarray:
        """True on the text of turns to learn: after their body mark and before their end."""
        learning = np.cumsum(ids == self.trained_start)
        begun = np.cumsum(ids == self.body)
        ended = np.cumsum(ids == self.end)
        # a learned turn began since the last end, its body too, and this isn't the mark itself
        learned_ends = np.concatenate([[0], learning])[np.maximum.accumulate(np.where(ids == self.end, np.arange(1, len(ids) + 1), 0))]
        return (learning > learned_ends) & (begun > ended) & (ids < self.start)

    def render(self, ids: np.ndarray) -> str:
        """The sequence as text, with the template's marks."""
        return "".join(
            RESERVED[part[0] - self.start] if part[0] >= self.start else self._text(part) for part in self._parts(ids, ids >= self.start)
        )

    def read(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The turns of an encoded conversation."""
        turns, ends = [], np.flatnonzero(ids == self.end)
        for begin, end in zip(np.append(0, ends[:-1] + 1), ends, strict=True):
            body = begin + int(np.flatnonzero(ids[begin:end] == self.body)[0])
            turns.append((unescape(self._text(ids[begin + 1 : body])), unescape(self._text(ids[body + 1 : end]))))
        return turns

    def learned_texts(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Unescaped text of each stretch under the mask."""
        return [unescape(self._text(part)) for part, on in zip(self._parts(ids, mask, single=False), self._parts(mask, mask, single=False), strict=True) if len(on) and on[0]]

    def _text(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8")

    @staticmethod
    def _parts(values: np.ndarray, marks: np.ndarray, single: bool = True) -> list[np.ndarray]:
        """Runs of equal ``marks``; with ``single`` each marked value is a run of its own."""
        new = np.diff(marks.astype(np.int8)) != 0
        if single:
            new |= marks[1:]
        return [p for p in np.split(values, np.flatnonzero(new) + 1) if len(p)]


def vocabulary(spark: SparkSession, folder: str | None = None):
    """The vocabulary's ranks, sent to the tasks; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


_codecs: dict[int, ChatCodec] = {}


def codec_of(ranks) -> ChatCodec:
    """The codec of broadcast ranks, built once in each Python process."""
    key = hash(ranks.value)
    if key not in _codecs:
        _codecs[key] = ChatCodec(ranks.value)
    return _codecs[key]


def format_conversations(
    turns: DataFrame, ranks, *, trained_roles: tuple[str, ...] = ("assistant",),
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """``(id, n_turns, input_ids, loss_mask)``: a row for each conversation.

    Turns are ordered by number, those without one first; equal numbers by role and text. A null
    role or text is empty, repeated rows are turns of their own, and rows without a conversation id
    form one conversation. Other columns are ignored. Tasks read sorted rows as they come, so they
    hold one conversation at a time.
    """
    ship_package(turns.sparkSession)
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"), *text)
    return (
        rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
        .mapInArrow(lambda batches: _format(batches, codec_of(ranks), trained_roles), "id long, n_turns long, input_ids array<int>, loss_mask array<boolean>")
        .withColumnRenamed("id", id_col)
    )


def _format(batches: Iterator[pa.RecordBatch], codec: ChatCodec, trained_roles: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    current, turns = None, []
    for batch in batches:
        done = []
        for of, role, text in zip(*(batch[c].to_pylist() for c in ("id", "role", "text")), strict=True):
            if turns and of != current:
                done.append((current, turns))
                turns = []
            current = of
            turns.append((role, text))
        yield _formatted(done, codec, trained_roles)
    if turns:
        yield _formatted([(current, turns)], codec, trained_roles)


def _formatted(conversations: list[tuple[int | None, list]], codec: ChatCodec, trained_roles: tuple[str, ...]) -> pa.RecordBatch:
    ids = [codec.encode(turns, trained_roles) for _, turns in conversations]
    at = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
    masks = [codec.loss_mask(i) for i in ids]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([of for of, _ in conversations], pa.int64()),
            pa.array([len(turns) for _, turns in conversations], pa.int64()),
            pa.ListArray.from_arrays(at, pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))),
            pa.ListArray.from_arrays(at, pa.array(np.concatenate([np.zeros(0, bool), *masks]))),
        ],
        ["id", "n_turns", "input_ids", "loss_mask"],
    )


def conversation_digests(formatted: DataFrame, ranks, *, id_col: str = "conv_id") -> DataFrame:
    """What the formatted sequences say, read back from their ids, to compare with the source.

    ``turns_sha256`` digests role, line break, text, line break of each turn; ``loss_sha256`` and
    ``loss_chars`` the text to learn; ``formatted_chars`` is the length of the rendered sequence.
    """
    ship_package(formatted.sparkSession)
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
    return (
        formatted.select(F.col(id_col).alias("id"), "input_ids", "loss_mask")
        .mapInArrow(lambda batches: _digest(batches, codec_of(ranks)), f"id long, {columns}").withColumnRenamed("id", id_col)
    )


def _digest(batches: Iterator[pa.RecordBatch], codec: ChatCodec) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_tokens"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    for batch in batches:
        rows = []
        for i in range(len(batch)):
            ids = batch["input_ids"][i].values.to_numpy()
            mask = batch["loss_mask"][i].values.to_numpy(zero_copy_only=False)
            turns = codec.read(ids)
            learned = "".join(codec.learned_texts(ids, mask))
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            digests = [sha256(t.encode()).hexdigest() for t in (whole, learned)]
            values = (batch["id"][i].as_py(), len(turns), digests[0], len(learned), digests[1], len(codec.render(ids)), len(ids))
            rows.append(dict(zip(names, values, strict=True)))
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(zip(names, types, strict=True))))

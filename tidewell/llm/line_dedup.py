"""Line deduplication: of lines that are equal or differ by a few edits, the first stays.

Lines are compared over the whole corpus. Equal lines meet by hash. For the others, a line cut into
``edits + 1`` segments keeps at least one of them whole under ``edits`` edits: its segments index
it, and longer or equally long lines probe the index with the substrings that could be that
segment, given both lengths. Lines that meet there are compared until an earlier one is near enough:
first by the parities of their character pairs, which few edits change little, then by edit distance,
whose band around the diagonal is one bit mask for each number of edits.

A line goes only for one that stays, so lines are settled in rounds: those without an earlier near
line stay, those near one of them go, and the next round has the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.sinks.staging import stage

# Lines of one segment key that are compared by one task.
KEY_LINES = 1_000
# A replaced character ends two pairs of neighbours and begins two; no edit changes more.
PAIRS_PER_EDIT = 4


def dedup_lines(
    docs: DataFrame, *, edits: int = 2, least_chars: int = 30, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated lines cut from the text, and ``n_lines_removed``.

    A line of at least ``least_chars`` characters goes if an earlier one that stays, by id and place,
    is equal or at most ``edits`` insertions, deletions or replacements away. Shorter lines stay even where they
    repeat, since headings, list items and short sentences belong to each text that has them. Empty lines and null
    texts stay as they are. Rows without id come first. Rows with the same id and text are one
    document, returned as often as they come. Other columns are passed on.
    """
    lines = _lines(docs, least_chars, id_col, text_col)
    firsts = lines.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    near = _near_lines(lines, edits).withColumn("near", F.lit(True))
    repeated = (
        firsts.join(near, "line", "left").where("n > 1 OR near").select("line", "first", F.coalesce("near", F.lit(False)).alias("near"))
    )
    removed = (
        lines.select("line", "place").join(repeated, "line").where("near OR place <> first")
        .groupBy(F.col("place.row").alias("__row")).agg(F.collect_set("place.at").alias("__cut"))
    )
    kept = F.array_join(
        F.filter(F.split(F.col(text_col), "\n"), lambda line, i: ~F.array_contains("__cut", i)), "\n"
    )
    columns = [kept_column(c, text_col, kept) for c in docs.columns if c != "n_lines_removed"]
    return docs.withColumn("__row", _row(id_col, text_col)).join(removed, "__row", "left").select(
        *columns, F.coalesce(F.size("__cut"), F.lit(0)).cast("long").alias("n_lines_removed")
    )


def kept_column(name: str, text_col: str, kept: Column) -> Column:
    column = F.col(f"`{name}`")
    return F.when(F.col("__cut").isNull(), column).otherwise(kept).alias(name) if name == text_col else column


def _row(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _lines(docs: DataFrame, least_chars: int, id_col: str, text_col: str) -> DataFrame:
    """``(line, text, place)``: a hash of each line that is long enough, and where it stands."""
    place = F.struct(F.col("id"), F.col("row"), F.col("at"))
    return (
        docs.select(F.col(id_col).alias("id"), _row(id_col, text_col).alias("row"), F.posexplode(F.split(F.col(text_col), "\n")).alias("at", "text"))
        .where(F.char_length("text") >= least_chars)
        .select(F.xxhash64("text").alias("line"), "text", place.alias("place"))
    )


def _segment(i: int, length: Column, segments: int, shift: int) -> Column:
    """Key of segment ``i`` of a line of ``length``, or of what may stand for it in a longer one."""
    begin = F.floor(length * i / segments).cast("int")
    size = F.floor(length * (i + 1) / segments).cast("int") - begin
    return F.xxhash64(length, F.lit(i), F.substring(F.col("text"), begin + (1 + shift), size))


def _near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """``(line)``: the lines that have a different, earlier line within ``edits`` that stays."""
    length = F.char_length("text")
    own = [_segment(i, length, edits + 1, 0) for i in range(edits + 1)]
    substrings = [
        _segment(i, length - shorter, edits + 1, shift)
        for shorter in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1)
    ]
    index = lines.select("line", F.explode(F.array(*own)).alias("key"))
    probes = lines.select("line", F.explode(F.array(*substrings)).alias("key"))
    indexed = index.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high"))
    probing = stage(
        probes.join(indexed, "key").where("low <> line OR high <> line").select("key", "line").distinct(), "probing-lines"
    )
    met = stage(index.join(probing.select("key").distinct(), "key", "left_semi").distinct(), "indexed-lines")
    wanted = probing.select("line").union(met.select("line")).distinct()
    texts = stage(
        lines.join(wanted, "line").groupBy("line").agg(F.min("place").alias("first"), F.min("text").alias("text"))
        .withColumn("pairs", _pair_parities(F.col("text"))), "line-texts",
    )
    blocks = F.ceil(F.count("*") / KEY_LINES).cast("int").alias("blocks")
    common = probing.union(met).groupBy("key").agg(blocks).where("blocks > 1")
    probing, met = (
        index.join(common, "key", "left").select("key", "line", F.coalesce("blocks", F.lit(1)).alias("blocks")) for index in (probing, met)
    )
    return _settle(probing, met, texts, edits)


def _settle(probing: DataFrame, met: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """The lines that go, of all in ``texts``. The first of the open lines always stays, so rounds end."""
    gone, left = [], texts
    while True:
        later = left.join(stage(_after_near(left, left, probing, met, edits), "later-lines"), "line")
        stays = left.join(later, "line", "left_anti")
        gone.append(stage(_after_near(later, stays, probing, met, edits), "near-lines"))
        left = stage(later.join(gone[-1], "line", "left_anti"), "open-lines")
        if left.isEmpty():
            return reduce(DataFrame.union, gone)
        probing, met = (stage(index.join(left, "line", "left_semi"), "open-keys") for index in (probing, met))


def _after_near(later: DataFrame, earlier: DataFrame, probing: DataFrame, met: DataFrame, edits: int) -> DataFrame:
    """Lines of ``later`` with a near one in ``earlier`` that comes before them.

    The lines of a common key are dealt to blocks, each of which is compared with all of the key's.
    """
    own_block = F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int").alias("block")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    near = (
        (F.col("a.key") == F.col("b.key")) & (F.col("a.block") == F.col("b.block")) & (F.col("b.first") < F.col("a.first"))
        & (F.bit_count(F.col("a.pairs").bitwiseXOR(F.col("b.pairs"))) <= PAIRS_PER_EDIT * edits)
        & _within_edits(F.col("a.text"), F.col("b.text"), edits)
    )
    found = [
        own.join(later, "line").select("*", own_block).alias("a")
        .join(others.join(earlier, "line").select("*", every_block).alias("b"), near, "left_semi").select("line")
        for own, others in ((probing, met), (met, probing))
    ]
    return found[0].union(found[1]).distinct()


def _characters(text: Column) -> Column:
    """Spark splits an empty text into one empty string, which isn't a character."""
    return F.array_remove(F.split(text, ""), "")


def _pair_parities(text: Column) -> Column:
    """64 bits: for each hash of two neighbouring characters, whether it occurs an odd number of times."""
    begin = F.struct(F.lit("").alias("last"), F.lit(0).cast("long").alias("bits"))

    def add(seen: Column, char: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(seen["last"], char), F.lit(64)))
        return F.struct(char.alias("last"), seen["bits"].bitwiseXOR(bit).alias("bits"))

    return F.aggregate(_characters(text), begin, add, lambda seen: seen["bits"])


def _within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether at most ``edits`` insertions, deletions or replacements turn ``b`` into ``a``.

    Once the first ``i`` characters of ``b`` are read, bit ``d`` of mask ``e`` tells whether they become the first
    ``i + d - edits`` of ``a`` within ``e`` edits. All places of the band advance together.
    """
    band = range(2 * edits + 1)
    begin = [sum(1 << d for d in band if 0 <= d - edits <= e) for e in range(edits + 1)]

    def equal_places(chars: Column) -> Column:
        """For each character of ``b``, the places of the band where ``a`` has the same."""
        return F.transform(_characters(b), lambda char, i: sum(
            (F.when(F.get(chars, i + (d - edits)) == char, 1 << d).otherwise(0) for d in band), F.lit(0)
        ))

    def advance(masks: Column, equal: Column) -> Column:
        after = [masks[0].bitwiseAND(equal)]
        for e in range(1, edits + 1):
            fewer = masks[e - 1]
            inserted, deleted = F.shiftright(fewer, 1), F.shiftleft(after[-1], 1).bitwiseAND(F.lit((1 << len(band)) - 1))
            after.append(masks[e].bitwiseAND(equal).bitwiseOR(fewer).bitwiseOR(inserted).bitwiseOR(deleted))
        return F.array(*after)

    # an array of one element, so that the characters of a are split once and not for each place
    equal = F.transform(F.array(_characters(a)), equal_places)[0]
    reached = F.aggregate(equal, F.array(*map(F.lit, begin)), advance)[edits]
    end = F.char_length(a) - F.char_length(b) + edits
    return end.between(0, 2 * edits) & (F.call_function("shiftright", reached, end).bitwiseAND(F.lit(1)) == 1)

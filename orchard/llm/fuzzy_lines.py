"""Drop lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared by their sets of character shingles.  MinHash signatures,
cut into bands, bring similar lines under an equal key; the exact Jaccard
similarity decides; linked lines form components, and of each the first line
of the corpus stays.

Each line is first compared with the first one under each of its keys, which
joins large groups of near copies at a cost that grows with their lines.  Then
all other pairs under a key are compared, except those that are linked by now;
a sketch, one bit of each hash, leaves out most pairs that aren't similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.llm.components import connected_components
from orchard.session import stored
from orchard.sources.tables import read_table

SHINGLE_CHARS = 4
SIMILARITY = 0.8
#: At similarity 0.8, 99.2 % of pairs share one of 16 bands of 6 hashes; at 0.36, 3.5 %.
BANDS, ROWS = 16, 6
#: A sketch has one bit of each hash; pairs of similarity 0.8 agree in 86 on average, in fewer than 74 once in 20,000 times.
SKETCH_BITS, SKETCH_AGREE = 96, 74
#: Bits of the filter that keeps other lines out of the search for texts.
FILTER_BITS = 1 << 27
#: Characters that are hashed at a time.
BLOCK_CHARS = 1 << 15
ODD = np.random.default_rng(7).integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def split_lines(text: str | None) -> list[str]:
    """The text's lines without white space around them; blank lines are empty strings."""
    return [line.strip() for line in (text or "").split("\n")]


def line_key(line: str) -> int:
    """64-bit hash that stands for a line."""
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) - (1 << 63)


def shingles(line: str) -> set[str] | np.ndarray:
    """The distinct shingles; a shorter line is one.  Usual characters take 16 bits, so a shingle is a number, and these are sorted."""
    line = line.ljust(SHINGLE_CHARS, "\0")
    if max(line) > "\uffff":
        return {line[k : k + SHINGLE_CHARS] for k in range(len(line) - SHINGLE_CHARS + 1)}
    text = np.frombuffer(line.encode("utf-16-le", "surrogatepass"), np.uint16).astype(np.uint64)
    size = len(text) - SHINGLE_CHARS + 1
    return np.unique(sum(text[k : k + size] << np.uint64(16 * k) for k in range(SHINGLE_CHARS)))


def jaccard(x: set[str] | np.ndarray, y: set[str] | np.ndarray) -> float:
    """Jaccard similarity of two lines' shingles."""
    if isinstance(x, np.ndarray) and isinstance(y, np.ndarray):
        every = np.sort(np.concatenate([x, y]))
        both = int((every[1:] == every[:-1]).sum())
    else:
        x, y = (set(z.view("<u2").reshape(-1, SHINGLE_CHARS).astype("<u4").view(f"<U{SHINGLE_CHARS}").ravel().tolist()) if isinstance(z, np.ndarray) else z for z in (x, y))
        both = len(x & y)
    return both / (len(x) + len(y) - both)


def similarity(a: str, b: str) -> float:
    """Jaccard similarity of two lines' sets of shingles."""
    return jaccard(shingles(a), shingles(b))


def _hashed(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit hashes of all lines' shingles in a row, and where each line begins."""
    sizes = np.array([max(len(line), SHINGLE_CHARS) for line in lines])
    text = np.frombuffer("".join(line.ljust(SHINGLE_CHARS, "\0") for line in lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    rolled = np.zeros(len(text) - SHINGLE_CHARS + 1, np.uint32)
    for k in range(SHINGLE_CHARS):
        rolled = rolled * np.uint32(0x01000193) + text[k : k + len(rolled)]
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x85EBCA77)
    rolled ^= rolled >> np.uint32(13)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    within = np.ones(len(rolled), bool)
    for k in range(1, SHINGLE_CHARS):  # shingles that reach into the next line
        within[ends[:-1] - k] = False
    rolled = rolled[within]
    return rolled, starts - (SHINGLE_CHARS - 1) * np.arange(len(lines))


def _least_hashes(lines: list[str], multipliers: np.ndarray) -> Iterator[np.ndarray]:
    """For each multiplier the smallest hash of every line's shingles."""
    rolled, starts = _hashed(lines)
    for odd in multipliers:
        yield np.minimum.reduceat(rolled * odd, starts)


def band_keys(lines: list[str]) -> np.ndarray:
    """A 64-bit key per line and band, from the smallest of the shingles' hashes under each multiplier."""
    hashes, keys = _least_hashes(lines, ODD), np.empty((len(lines), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(lines), band + 1, np.uint64)
        for least in islice(hashes, ROWS):
            key = (key ^ least) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        keys[:, band] = key
    return keys.view(np.int64)


def sketches(lines: list[str]) -> np.ndarray:
    """One bit of each smallest hash, as two 64-bit numbers per line."""
    bits = np.zeros((len(lines), 128), np.uint8)
    for k, least in enumerate(_least_hashes(lines, ODD[:SKETCH_BITS])):
        bits[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(31)
    return np.packbits(bits, axis=1, bitorder="little").view(np.int64)


def _blocks(lines: list[str]) -> Iterator[list[str]]:
    block, chars = [], 0
    for line in lines:
        block.append(line)
        chars += len(line)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _banded(bodies: DataFrame) -> DataFrame:
    """(key, line) for every band of every line; a task sends a line that repeats in a batch once."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = list({line for body in batch["body"] for line in split_lines(body) if line})
            for block in _blocks(lines):
                yield pd.DataFrame({"key": band_keys(block).ravel(), "line": np.repeat([line_key(t) for t in block], BANDS)})

    return bodies.mapInPandas(sign, "key long, line long")


def _described(bodies: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, line_text, s0, s1) of the wanted lines: text and sketch; a filter of fixed size lets tasks send on few others."""
    slot = F.pmod("line", F.lit(FILTER_BITS)) + 1
    pieces = wanted.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for piece, part in pieces.collect():
        bits[piece - 1] = np.frombuffer(part, np.uint8)
    shared = bodies.sparkSession.sparkContext.broadcast(bits.ravel())

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = list({line for body in batch["body"] for line in split_lines(body) if line})
            at = np.array([line_key(t) for t in lines], np.int64) % FILTER_BITS
            likely = np.flatnonzero(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1)
            for block in _blocks([lines[k] for k in likely.tolist()]):
                sketch = sketches(block)
                yield pd.DataFrame({"line": [line_key(t) for t in block], "line_text": pd.Series(block, dtype=object), "s0": sketch[:, 0], "s1": sketch[:, 1]})

    found = bodies.mapInPandas(describe, "line long, line_text string, s0 long, s1 long").join(wanted, "line", "left_semi")
    return stored(found.dropDuplicates(["line"]), "line-texts")


def _likely(least: float) -> Column:
    """Whether the sketches of a pair, in s0_a, s1_a, s0_b and s1_b, allow for the similarity."""
    differing = sum(F.bit_count(F.col(f"{s}_a").bitwiseXOR(F.col(f"{s}_b"))) for s in ("s0", "s1"))
    # The sketch's limit is made for similarity 0.8; a lower one allows for more differing bits in proportion.
    return differing <= (SKETCH_BITS - SKETCH_AGREE) * max(1.0, (1 - least) / (1 - SIMILARITY))


def _side(rows: DataFrame, side: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(side if c == "line" else c if c == "key" else f"{c}_{side}") for c in rows.columns])


def _first_pairs(met: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """The likely pairs (a, b) of a line with the first one under one of its keys."""
    pairs = met.select(F.col("first").alias("a"), F.col("line").alias("b")).where("a <> b").distinct()
    return stored(pairs.join(_side(sketched, "a"), "a").join(_side(sketched, "b"), "b").where(_likely(least)).select("a", "b"), "first-pairs")


def _other_pairs(met: DataFrame, sketched: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """All likely pairs (a, b) of lines that share a key and aren't linked by `roots`.

    Of such a pair, one line at least is outside the key's largest component,
    so the lines of that one aren't paired with each other.
    """
    named = met.select("key", "line").join(sketched, "line").join(roots.withColumnRenamed("node", "line"), "line", "left").withColumn("root", F.coalesce("root", "line"))
    outside = named.withColumn("main", F.mode("root").over(Window.partitionBy("key"))).where("root <> main").drop("main")
    pairs = _side(outside, "a").join(_side(named, "b").hint("merge"), "key").where((F.col("root_a") != F.col("root_b")) & _likely(least))
    return stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "other-pairs")


def _similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of the pairs (a, b) whose lines are at least so similar."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        known = {t: shingles(t) for t in {*a, *b}}
        return pd.Series([jaccard(known[x], known[y]) for x, y in zip(a, b, strict=True)], dtype=float)

    first, second = (texts.select(F.col("line").alias(k), F.col("line_text").alias(f"text_{k}")) for k in ("a", "b"))
    return pairs.join(first, "a").join(second, "b").where(compared("text_a", "text_b") >= least).select("a", "b")


def similar_lines(bodies: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(node, root) for lines, by `line_key`, that are linked to an earlier root; others have no row."""
    beside = Window.partitionBy("key").orderBy("line")
    met = _banded(bodies).select("key", "line", F.first("line").over(beside).alias("first"), F.lag("line").over(beside).alias("before"), F.lead("line").over(beside).alias("after"))
    # A line that several tasks sent comes more than once; this takes one row of each, if the key has other lines.
    met = stored(met.where("before <> line OR first = line AND after <> line").select("key", "line", "first"), "met")
    lines = _described(bodies, met.select("line").distinct())
    sketched, texts = lines.select("line", "s0", "s1"), lines.select("line", "line_text")
    roots = connected_components(_similar(_first_pairs(met, sketched, least), texts, least))
    others = _similar(_other_pairs(met, sketched, roots, least), texts, least)
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(others))


def mark_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """One row per input row: row_tag, id, n_lines and dropped, the numbers (from 0) of the lines to leave out.

    Of each component of similar lines the first stays, by id, row and place in
    the text.  Blank lines always stay; null and empty texts have one.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_tag"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))

    @F.pandas_udf("array<long>")
    def keys(bodies: pd.Series) -> pd.Series:
        return pd.Series([[line_key(t) if t else None for t in split_lines(b)] for b in bodies])

    held = stored(rows.select("row_tag", "id", keys("body").alias("lines")), "line-keys")
    roots = similar_lines(rows.select("body"), least)
    places = held.select("row_tag", "id", F.posexplode("lines").alias("place", "line")).where("line IS NOT NULL")
    places = places.join(roots, F.col("line") == F.col("node"), "left").withColumn("root", F.coalesce("root", "line"))
    order = F.struct("id", "row_tag", "place")
    first = places.groupBy("root").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").select("root", "first")
    gone = places.join(first, "root").where(~order.eqNullSafe(F.col("first"))).groupBy("row_tag").agg(F.sort_array(F.collect_list("place")).alias("dropped"))
    return held.join(gone, "row_tag", "left").select(
        "row_tag", "id", F.size("lines").cast("long").alias("n_lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    )


def without_lines(text: str | None, dropped: list[int]) -> str | None:
    """The text without the lines of these numbers."""
    gone = set(dropped)
    return None if text is None else "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many lines it has and which of them repeat an earlier line of the corpus."""
    found = mark_repeated_lines(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_lines", F.size("dropped").cast("long").alias("n_dropped"), "dropped")

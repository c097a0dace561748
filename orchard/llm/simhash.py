"""Near duplicates by SimHash: one 64-bit fingerprint per text, linked at a small bit distance.

Two fingerprints that differ in at most `distance` bits, cut into
distance // 2 + 1 segments, have a segment with at most one differing bit.
Each segment is indexed once per bit with that bit cleared, so such a pair
meets under an equal key; the join then checks the whole distance and lets a
pair out under one key only.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.components import connected_components
from orchard.session import stored
from orchard.sources.tables import read_table

BITS = 64
SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
BLOCK = 1 << 17
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bitwise majority over the XXH64 of all word shingles, as a signed 64-bit number.

    Words are separated by ASCII white space, A-Z is lower-cased, repeated
    shingles count each time.  A text of fewer words is one shingle; a text
    without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width)), strict=False))
    votes, total = np.zeros(BITS, np.int64), 0
    while len(hashes := np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, BLOCK), repeat(SEED)), np.uint64)):
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(hashes)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def _bits_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return bits(text)


def _segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the distance // 2 + 1 segments."""
    edges = [BITS * k // (distance // 2 + 1) for k in range(distance // 2 + 2)]
    return [(lo, hi - lo) for lo, hi in zip(edges, edges[1:], strict=False)]


def _variants(bits: Column, distance: int) -> Column:
    """Array of (place, value): each segment once per bit, with this bit cleared; place is that bit's number."""
    return F.array(
        *[
            F.struct(F.lit(lo + k).alias("place"), bits.bitwiseAND(F.lit(_signed(((1 << width) - 1 << lo) & ~(1 << lo + k)))).alias("value"))
            for lo, width in _segments(distance)
            for k in range(width)
        ]
    )


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def _let_out(differing: Column, place: Column, distance: int) -> Column:
    """Whether a pair with these differing bits is let out here: under one place of its first near segment."""
    here = F.lit(False)
    for lo, width in reversed(_segments(distance)):
        part = differing.bitwiseAND(F.lit(_signed((1 << width) - 1 << lo)))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
        here = F.when(part == 0, place == lo).when(F.bit_count(part) == 1, part == bit).otherwise(here)
    return here


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints in column `bits` that differ in 1 to `distance` bits."""
    keys = prints.select("bits", F.explode(_variants(F.col("bits"), distance)).alias("key")).select("bits", "key.*")
    left, right = (keys.select("place", "value", F.col("bits").alias(name)) for name in ("a", "b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= distance)
    # Size estimates leave out the 64 keys of a fingerprint, so without the hint the driver would collect all of them to broadcast.
    return left.join(right.hint("merge"), ["place", "value"]).where(near & _let_out(differing, F.col("place"), distance)).select("a", "b")


def _groups(rows: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """Adds bits, component_id and kept to rows of (row_tag, id, body); the texts are read once and not kept."""
    rows = stored(rows.select("row_tag", "id", _bits_column(F.col("body"), shingle_words).alias("bits")), "fingerprints")
    prints = rows.groupBy("bits").agg(
        F.min("id").alias("first_id"), F.coalesce(F.min_by("row_tag", "id"), F.min("row_tag")).alias("first_row")
    )
    roots = connected_components(near_fingerprints(prints, distance))
    member = prints.join(roots, F.col("bits") == F.col("node"), "left").withColumn("root", F.coalesce("root", "bits"))
    named = member.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.coalesce(F.min_by("first_row", "first_id"), F.min("first_row")).alias("keep_row"),
    )
    return rows.join(member.join(named, "root").select("bits", "component_id", "keep_row"), "bits").select(
        "row_tag", "id", "bits", "component_id", (F.col("row_tag") == F.col("keep_row")).alias("kept")
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """One row per input row: row_tag, id, bits, component_id and kept.

    Texts with equal fingerprints are linked, and so are fingerprints at most
    `distance` bits apart; component_id is the smallest id reachable over
    links, null only where the whole group has no id.  `kept` marks one row of
    each group: one that carries the smallest id.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_tag"), F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    return _groups(rows, shingle_words, distance)


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """The rows of `docs`, all columns, with the one document of each near-duplicate group that is `kept`.

    The numbered rows are written to the shared folder first, so that the
    numbers hold whatever happens to an executor between the two reads.
    """
    held = stored(docs.select(F.monotonically_increasing_id().alias("row_tag"), F.struct("*").alias("doc")), "numbered")
    rows = held.select("row_tag", F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("body"))
    gone = _groups(rows, shingle_words, distance).where("not kept").select("row_tag")
    return held.join(gone, "row_tag", "left_anti").select("doc.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents: 3-word shingles, fingerprints linked at 2 or fewer bits."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, distance=2)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "kept"
    )

"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

Leaves are sentences with the white space after them, so that they hold the
whole text.  A paragraph is a line; a section ends at an empty line or after a
paragraph whose own hash says so, which keeps the borders in place when text
elsewhere changes.  Each node's hash covers its children, so equal roots mean
equal texts, and a comparison descends only into branches that differ.

A fingerprint is the root in 32 hex digits, a colon, and the leaves in 8
digits each: `,` ends a paragraph and `;` a section.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.tables import read_table

SENTENCE = re.compile(r"[^.!?。！？]*(?:[.!?。！？]+\s*|$)")
WORD = re.compile(r"\s*\S+\s*")
#: A sentence longer than this is cut after every word whose hash is a multiple of 8.
LONG_SENTENCE = 80
#: Paragraphs in a section, on average, where no empty line ends it before.
SECTION = 8


def _leaves(paragraph: str) -> Iterator[str]:
    for sentence in SENTENCE.findall(paragraph):
        if len(sentence) <= LONG_SENTENCE:
            if sentence:
                yield sentence
            continue
        held: list[str] = []
        for word in WORD.findall(sentence) or [sentence]:
            held.append(word)
            if crc32(word.strip().encode("utf-8", "surrogatepass")) % 8 == 0:
                yield "".join(held)
                held = []
        if held:
            yield "".join(held)


def fingerprint(text: str | None) -> str:
    """Merkle fingerprint of a text; null is the empty text, which has no leaves."""
    sections: list[str] = []
    paragraphs: list[str] = []
    root, section = xxhash.xxh3_128(), xxhash.xxh3_128()
    for line in (text or "").splitlines(keepends=True):
        leaves = [xxhash.xxh3_64_hexdigest(leaf.encode("utf-8", "surrogatepass")) for leaf in _leaves(line)]
        node = xxhash.xxh3_128_digest("".join(leaves))
        section.update(node)
        paragraphs.append("".join([leaf[:8] for leaf in leaves]))
        if node[0] % SECTION == 0 or line.isspace():
            root.update(section.digest())
            section.reset()
            sections.append(",".join(paragraphs))
            paragraphs = []
    if paragraphs:
        root.update(section.digest())
        sections.append(",".join(paragraphs))
    return f"{root.hexdigest()}:{';'.join(sections)}"


def _unmatched(mine: Iterable[str], theirs: Iterable[str]) -> tuple[Counter[str], Counter[str]]:
    a, b = Counter(mine), Counter(theirs)
    return a - b, b - a


def changed_branches(a: str, b: str) -> tuple[list[str], list[str]]:
    """Leaves of each of two fingerprints that the other lacks; equal sections and paragraphs are not entered."""
    if a[:32] == b[:32]:
        return [], []
    sides = _unmatched(a[33:].split(";"), b[33:].split(";"))
    sides = _unmatched(*[(p for s in side.elements() for p in s.split(",")) for side in sides])
    sides = _unmatched(*[(p[k : k + 8] for p in side.elements() for k in range(0, len(p), 8)) for side in sides])
    return list(sides[0].elements()), list(sides[1].elements())


def likeness(a: str, b: str) -> float:
    """Share of their leaves that two fingerprints have in common, from 0 to 1; 1 if the roots are equal."""
    if a[:32] == b[:32]:
        return 1.0
    total = sum(len(x[33:].replace(",", "").replace(";", "")) // 8 for x in (a, b))
    return 1 - sum(map(len, changed_branches(a, b))) / total if total else 0.0


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(range, bridge, id, body) dealt by ranges of the id and sorted, so that each row is followed by the next one.

    Every range ends with a copy (`bridge`) of the first row of the next range, the
    last with that of the first, so each task can pair its rows on its own.
    Null ids come first; rows that repeat an id are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = rows.agg(F.percentile_approx("id", [k / (2 * parts) for k in range(1, 2 * parts)])).first()[0] or []
    number = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in sorted(set(edges))]), lambda e: e <= F.col("id")))
    rows = rows.select(F.when(F.col("id").isNull(), 0).otherwise(number).alias("range"), "id", F.xxhash64("body").alias("tie"), "body")
    order = F.struct(F.col("id").isNotNull().alias("named"), "id", "tie")
    firsts = rows.groupBy("range").agg(F.min(order).alias("first")).orderBy("range").select("range", "first.id", "first.tie").collect()
    before = [r["range"] for r in firsts]
    before = before[-1:] + before[:-1]
    starts = spark.createDataFrame([(b, r["id"], r["tie"]) for b, r in zip(before, firsts, strict=True)], "into int, first_id long, first_tie long")
    bridges = rows.join(F.broadcast(starts), F.col("id").eqNullSafe(F.col("first_id")) & (F.col("tie") == F.col("first_tie")))
    bridges = bridges.groupBy("into").agg(F.first("id").alias("id"), F.first("tie").alias("tie"), F.first("body").alias("body"))
    both = rows.select("range", F.lit(False).alias("bridge"), "id", "tie", "body").unionByName(
        bridges.select(F.col("into").alias("range"), F.lit(True).alias("bridge"), "id", "tie", "body")
    )
    return both.repartition(parts, "range").sortWithinPartitions("range", "bridge", F.col("id").asc_nulls_first(), "tie").drop("tie")


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next), one row per input row.

    Each text is compared with an edited one, whose last half comes from the
    next document, and with the next document itself.
    """

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: tuple | None = None
        for batch in batches:
            out = []
            for bridge, doc_id, text in zip(batch["bridge"], batch["id"].astype("Int64"), batch["body"], strict=True):
                own = fingerprint(text)
                if last and not last[0]:
                    edited = half_replaced(last[2], text)
                    print_of_edited = fingerprint(edited)
                    out.append((last[1], len(last[2]), edited, last[3], print_of_edited, likeness(last[3], print_of_edited), likeness(last[3], own)))
                last = bridge, doc_id, text, own
            yield pd.DataFrame(out, columns=["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next(docs, id_col, text_col).mapInPandas(
        pair, "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they are."""
    found = compare_with_edits(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )

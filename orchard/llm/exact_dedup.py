"""Exact duplicates: group by a 128-bit content hash, compare the texts inside each group.

Only DataFrame functions run here.  Copies are combined before the shuffle
(one text per task and distinct text), so a text that makes up a third of the
corpus costs no task more than another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only; null counts as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def copy_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "min",
    normalise: Callable[[Column], Column] = fold_ascii_case,
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per input row: row_tag, id, keep_id, group_size, kept, text_sha256.

    Rows are copies when their normalised texts are identical.  Of each class the
    row with the smallest id stays (the largest with keep="max"); among rows that
    repeat this id exactly one stays.  Null texts equal the empty one; null ids
    stay only where a class has no other.  Different texts with the same content
    hash are told apart by grouping on the text too, and by a second digest where
    rows find their class.  `row_tag` numbers the rows of `docs`, which must
    therefore read stored data (a Parquet table, say).
    """
    text = normalise(F.col(text_col))
    rows = docs.select(F.monotonically_increasing_id().alias("row_tag"), F.col(id_col).alias("id"), text.alias("body"))
    best, best_row = (F.min, F.min_by) if keep == "min" else (F.max, F.max_by)
    classes = (
        rows.groupBy(content_hash(F.col("body")).alias("hash"), "body")
        .agg(
            F.count("*").alias("copies"),
            best("id").alias("keep_id"),
            F.coalesce(best_row("row_tag", "id"), F.min("row_tag")).alias("keep_row"),
        )
        .where("copies > 1")
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "copies", "keep_id", "keep_row")
    )
    keyed = rows.select("row_tag", "id", content_hash(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256"))
    return keyed.join(classes, ["hash", "text_sha256"], "left").select(
        "row_tag",
        "id",
        F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_row", "row_tag") == F.col("row_tag")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min") -> DataFrame:
    """The rows of `docs`, all columns, without the copies that `copy_classes` drops."""
    gone = copy_classes(docs, id_col, text_col, keep).where("not kept").select("row_tag")
    tagged = docs.select(F.monotonically_increasing_id().alias("row_tag"), F.struct("*").alias("doc"))
    return tagged.join(gone, "row_tag", "left_anti").select("doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copy classes of all documents; of equal texts the one with the largest doc_id stays."""
    found = copy_classes(read_table(spark, folder, "documents"), keep="max")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


#: The same result in DuckDB SQL.
DOCUMENT_COPIES_SQL = """
WITH d AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY body) AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
    doc_id = max(doc_id) OVER (PARTITION BY body) AS kept, sha256(body) AS text_sha256
FROM d
"""

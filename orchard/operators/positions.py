"""Pair the lines of files by their position, without sorting them into one task.

Each task reads a block of a file from front to back and numbers its rows on the
way.  The blocks' row counts, a table of one row per block, then give where each
block begins among all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.relational import small_side
from orchard.session import stored


def numbered_lines(read: DataFrame) -> DataFrame:
    """Add `line`, from 1 over all files by name, to a DataFrame just read from text or CSV files."""
    block = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start")]
    rows = stored(read.select("*", *block, F.monotonically_increasing_id().alias("_id")), "lines")
    blocks = rows.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("_file", "_start", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return rows.join(small_side(offsets), ["_file", "_start"]).withColumn("line", F.col("_id") + F.col("_offset")).select("line", *read.columns)


def pair_by_line(left: DataFrame, right: DataFrame) -> DataFrame:
    """The n-th row of one set of files beside the n-th of another; raises ValueError if their numbers of lines differ."""
    left, right = numbered_lines(left), numbered_lines(right)
    sizes = left.count(), right.count()
    if sizes[0] != sizes[1]:
        raise ValueError(f"the files have {sizes[0]} and {sizes[1]} lines")
    return left.join(right, "line")


def attach_predictions(rows: DataFrame, predictions_path: str) -> DataFrame:
    """Add `prediction` to rows just read from files, from files that hold one number per line in the same order."""
    numbers = rows.sparkSession.read.schema("prediction double").option("mode", "FAILFAST").csv(predictions_path)
    return pair_by_line(rows, numbers)

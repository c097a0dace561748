"""Wide/long reshaping and panel alignment.

Pivots always take an explicit value list: Spark would otherwise run an
extra job to discover the distinct values, and the output schema would
depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def wide_to_long(
    df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "variable", value: str = "value"
) -> DataFrame:
    """Stack ``cols`` into (name, value) rows and drop missing cells.

    ``unpivot`` keeps NULL cells, so they are filtered out explicitly.
    """
    stacked = df.unpivot(list(ids), list(cols), name, value)
    return stacked.where(F.col(value).isNotNull())


def long_to_wide(
    df: DataFrame,
    ids: Sequence[str],
    on: str,
    value: str,
    values: Sequence,
    prefix: str = "",
    agg: str = "first",
) -> DataFrame:
    """One column per listed value of ``on``, named ``prefix + str(value)``."""
    fn = getattr(F, agg)
    wide = df.groupBy(*ids).pivot(on, list(values)).agg(fn(value))
    return wide.select(*ids, *[F.col(f"`{v}`").alias(f"{prefix}{v}") for v in values])


def align_panel(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer alignment of measure tables on shared keys.

    Keys are coalesced by ``join(on=...)``; a key present in any frame
    gives one row, with NULL for measures that lack it.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, on=list(keys), how="full")
    return out


def transpose_summary(df: DataFrame, index: str, name: str = "column") -> DataFrame:
    """Swap the axes of a small summary table: rows become columns.

    The summary is unpivoted to (index, name, value) triples and pivoted on
    the index values, which must be listed explicitly by the caller's data.
    """
    cols = [c for c in df.columns if c != index]
    long = df.select(index, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [index], cols, name, "value"
    )
    values = [r[0] for r in df.select(index).collect()]
    return long.groupBy(name).pivot(index, values).agg(F.first("value"))

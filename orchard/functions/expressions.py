"""Scalar column expressions.

All of these are compositions of ``pyspark.sql.functions``; none runs Python
per row, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------------ dates and times


def parse_timestamp(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to timestamp without zone; a malformed value gives NULL."""
    return F.try_to_timestamp(col_(c), F.lit(fmt)).cast("timestamp_ntz")


def parse_int_date(c) -> Column:
    """Integer yyyyMMdd to a date; an impossible date gives NULL."""
    return F.try_to_date(F.lpad(col_(c).cast("string"), 8, "0"), "yyyyMMdd")


def weekday(c) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(col_(c))


def seconds_of_day(c) -> Column:
    """Seconds since midnight of a timestamp."""
    ts = col_(c)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def between_time(c, start: str, end: str) -> Column:
    """Time of day within [start, end], both ends included ('HH:mm:ss')."""

    def secs(t: str) -> int:
        h, m, s = (int(x) for x in t.split(":"))
        return h * 3600 + m * 60 + s

    sod = seconds_of_day(c)
    return (sod >= secs(start)) & (sod <= secs(end))


def calendar_parts(c) -> dict[str, Column]:
    """year, month, day, hour and weekday (Monday = 0) of a timestamp."""
    ts = col_(c)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "weekday": weekday(ts),
    }


# ------------------------------------------------------------------ numbers


def floor_divide(c, d) -> Column:
    """Division rounded down (``div`` truncates toward zero)."""
    return F.floor(col_(c) / F.lit(d)).cast("long")


def value_class(c, lo: float, hi: float, n: int) -> Column:
    """Equal classes 0..n-1 over [lo, hi], left-closed; below lo is 0, hi and above are n-1."""
    x = col_(c)
    raw = F.floor((x - F.lit(lo)) * F.lit(n) / F.lit(hi - lo)).cast("int")
    return F.when(x.isNotNull(), F.greatest(F.lit(0), F.least(F.lit(n - 1), raw)))


def is_missing(c) -> Column:
    """NULL, or NaN for floating columns."""
    x = col_(c)
    return x.isNull() | F.isnan(x)


def present(c, numeric_float: bool) -> Column:
    """The value with NaN turned into NULL (when the column is floating)."""
    x = col_(c)
    return F.when(~F.isnan(x), x) if numeric_float else x


# ------------------------------------------------------------------ seeded hashing


def hash_unit(seed: int, *cols) -> Column:
    """Deterministic uniform number in [0, 1) from a seed and key columns.

    The first 8 hex digits of ``md5('<seed>:<k1>|<k2>...')`` over 2^32: the
    same seed and key give the same number whatever the partitioning.
    """
    key = F.concat_ws("|", *[col_(c).cast("string") for c in cols])
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


# ------------------------------------------------------------------ strings


def initial(c) -> Column:
    return F.substring(col_(c), 1, 1)


def name_title(c) -> Column:
    """First run of non-space, non-comma characters after the first comma ('Mrs.')."""
    return F.nullif(F.regexp_extract(col_(c), r"^[^,]*,\s*([^\s,]+)", 1), F.lit(""))


def normalize_text(c) -> Column:
    """Lower case with every newline replaced by one space."""
    return F.regexp_replace(F.lower(col_(c)), "\n", " ")

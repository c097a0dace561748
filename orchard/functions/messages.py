"""Parsing of keyword-stream payloads (one JSON object per delivery).

Works on batch and streaming DataFrames alike: it is a projection of
``from_json`` and built-in functions, so it is stateless and JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screen_name", T.StringType()),
                    T.StructField("followers_count", T.LongType()),
                    T.StructField("verified", T.BooleanType()),
                ]
            ),
        ),
        T.StructField("lang", T.StringType()),
    ]
)

FLAT_COLUMNS = ["seq", "message_id", "created_at", "user_name", "followers_count", "text", "lang"]

_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"


def parse_created_at(c: Column) -> Column:
    """'Wed Jun 02 10:15:03 +0000 2021' to a UTC timestamp without zone.

    The wall-clock part is parsed without the weekday (which Spark does not
    parse) and shifted from its offset to UTC.
    """
    parts = F.split(F.trim(c), r"\s+")
    wall = F.try_to_timestamp(
        F.concat_ws(" ", F.get(parts, 5), F.get(parts, 1), F.get(parts, 2), F.get(parts, 3)),
        F.lit("yyyy MMM dd HH:mm:ss"),
    ).cast("timestamp_ntz")
    offset = F.regexp_replace(F.get(parts, 4), r"^([+-]\d\d)(\d\d)$", "$1:$2")
    return F.when(
        F.get(parts, 4).rlike(r"^[+-]\d{4}$") & wall.isNotNull(),
        F.convert_timezone(offset, F.lit("UTC"), wall),
    )


def parsed(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``_m``, the parsed payload struct (NULL fields when it does not parse)."""
    return df.withColumn("_m", F.from_json(F.col(payload), PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"}))


def is_parseable(require_id: bool = False) -> Column:
    ok = F.col("_m.text").isNotNull() & F.col("_m.user.screen_name").isNotNull()
    return ok & F.col("_m.id").isNotNull() if require_id else ok


def flatten_messages(df: DataFrame, payload: str = "payload") -> DataFrame:
    """One typed row per delivery whose payload parses; others give no row."""
    p = parsed(df, payload).where(is_parseable())
    return p.select(
        "seq",
        F.col("_m.id").alias("message_id"),
        parse_created_at(F.col("_m.created_at")).alias("created_at"),
        F.col("_m.user.screen_name").alias("user_name"),
        F.col("_m.user.followers_count").alias("followers_count"),
        F.coalesce(F.col("_m.extended_tweet.full_text"), F.col("_m.text")).alias("text"),
        F.col("_m.lang").alias("lang"),
    )


def bad_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Deliveries whose payload does not parse, with the reason."""
    p = parsed(df, payload).where(~is_parseable())
    reason = (
        F.when(F.trim(F.coalesce(F.col(payload), F.lit(""))) == "", F.lit("empty"))
        .when(F.col(payload).rlike(r'^\s*\{\s*"limit"'), F.lit("limit_notice"))
        .otherwise(F.lit("unparseable"))
    )
    return p.select("seq", reason.alias("reason"), F.col(payload).alias("payload"))


def has_token(text: Column, keyword: str) -> Column:
    """True when ``keyword`` is a token of the lower-cased text split at non-word characters."""
    tokens = F.split(F.lower(text), r"[^\p{L}\p{N}_]+")
    return F.array_contains(tokens, F.lit(keyword.lower()))


def keep_messages(flat: DataFrame, keyword: str = "ocean", languages=("en",)) -> DataFrame:
    return flat.where(F.col("lang").isin(list(languages)) & has_token(F.col("text"), keyword))

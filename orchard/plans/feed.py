"""Message feed jobs: flatten, dedupe, ingest, extract and sentiment.

Table: messages (seq, received_at, payload) in arrival order.  The streaming
jobs read the table's file as a stream source and write to fresh folders
under the session's shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.functions.messages import flatten_messages
from orchard.functions.sentiment import with_compound_score
from orchard.session import scratch_path
from orchard.sources.tables import read_table, table_path
from orchard.streaming import feed as st


def message_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parseable payload as a typed row, in batch."""
    return flatten_messages(read_table(spark, data_dir, "messages"))


def message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound sentiment score in [-1, 1] for each flattened message."""
    flat = message_flatten(spark, data_dir)
    return with_compound_score(flat.select("seq", "message_id", "user_name", "text"), "text", "sentiment")


def tweet_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, keep English messages on 'ocean', stage them; returns the staged table."""
    base = scratch_path(spark, "feed-ingest")
    staging, quarantine = f"{base}/staging", f"{base}/quarantine"
    st.run_to_end(st.start_ingest(spark, table_path(data_dir, "messages"), staging, quarantine, f"{base}/checkpoint"))
    return st.read_staged(spark, staging)


def message_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id over the whole stream: first seq, deliveries, user name."""
    base = scratch_path(spark, "feed-dedupe")
    q = st.start_dedupe(spark, table_path(data_dir, "messages"), f"{base}/changes", f"{base}/checkpoint")
    st.run_to_end([q])
    return st.current_dedupe(spark, f"{base}/changes")


def feed_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and count messages on 'ocean' and their authors per hour; returns the counts at its end."""
    base = scratch_path(spark, "feed-volume")
    st.run_to_end([st.start_hourly_volume(spark, table_path(data_dir, "messages"), base, f"{base}/checkpoint")])
    return st.read_hourly_volume(spark, base)


HOURLY_VOLUME_SQL = """
WITH d AS (SELECT seq, TRY_CAST(payload AS JSON) AS j FROM messages WHERE json_valid(payload)),
kept AS (SELECT seq, CAST(j->>'$.id' AS BIGINT) AS id, j->'user'->>'screen_name' AS author,
           try_strptime(j->>'$.created_at', '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' AS created,
           coalesce(j->'extended_tweet'->>'full_text', j->>'$.text') AS text
         FROM d WHERE j->>'$.lang' = 'en'),
one AS (SELECT DISTINCT ON (id) * FROM kept
        WHERE id IS NOT NULL AND regexp_matches(lower(text), '(^|[^a-z0-9_])ocean([^a-z0-9_]|$)') ORDER BY id, seq)
SELECT CAST(date_trunc('hour', created) AS TIMESTAMP) AS hour, count(*) AS messages, count(DISTINCT author) AS authors
FROM one WHERE created IS NOT NULL GROUP BY 1
"""


def tweet_sentiment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, score and load (user_name, text, sentiment); returns the loaded table.

    Runs the loader once to the end of the staged rows; in production the
    same writer runs every 30 seconds.
    """
    base = scratch_path(spark, "feed-sentiment")
    staging, quarantine = f"{base}/staging", f"{base}/quarantine"
    st.run_to_end(st.start_ingest(spark, table_path(data_dir, "messages"), staging, quarantine, f"{base}/ck-ingest"))
    spark.sql("CREATE DATABASE IF NOT EXISTS orchard_feed")
    table = "orchard_feed.scored_messages_" + base.rsplit("-", 1)[-1]
    q = st.start_sentiment_load(spark, staging, table, f"{base}/ck-load", available_now=True)
    st.run_to_end([q])
    return spark.table(table).select("user_name", "text", "sentiment")

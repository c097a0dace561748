"""Streaming jobs over the message feed.

Source: a folder (or file glob) of Parquet deliveries (seq, received_at,
payload), read with ``readStream``.  Every job keeps its source offsets in
a checkpoint folder, so a stopped and restarted query continues where the
last committed batch ended.  Sinks are either Spark's file sink (exactly
once with the checkpoint) or ``foreachBatch`` writers that overwrite the
folder of their own batch id, so a replayed batch replaces its output
instead of adding to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orchard.functions.messages import bad_payloads, flatten_messages, is_parseable, keep_messages, parsed
from orchard.functions.sentiment import with_compound_score

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)


def stream_files(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None):
    """Streaming Parquet read of a folder or of one file, on any file system.

    The stream source takes a single file only as the match of a pattern, so
    the last character is given as one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if path.endswith(".parquet") else path)


def read_deliveries(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of delivery files from a folder or a single Parquet file."""
    return stream_files(spark, source, DELIVERY_SCHEMA, max_files_per_trigger)


def _trigger(writer, available_now: bool, every: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every or "30 seconds")


def start_ingest(
    spark: SparkSession,
    source: str,
    staging: str,
    quarantine: str,
    checkpoint: str,
    keyword: str = "ocean",
    languages=("en",),
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Flatten, filter and append kept messages to ``staging``; bad payloads go to ``quarantine``.

    Two file-sink queries share the source; each has its own checkpoint, so
    each is exactly-once across restarts.
    """
    deliveries = read_deliveries(spark, source)
    kept = keep_messages(flatten_messages(deliveries), keyword, languages).select(*STAGED_SCHEMA.fieldNames())
    q1 = _trigger(
        kept.writeStream.format("parquet").option("path", staging).option("checkpointLocation", f"{checkpoint}/staging"),
        available_now, None,
    ).start()
    q2 = _trigger(
        bad_payloads(deliveries)
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine"),
        available_now, None,
    ).start()
    return [q1, q2]


def run_to_end(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_staged(spark: SparkSession, staging: str) -> DataFrame:
    return spark.read.schema(STAGED_SCHEMA).parquet(staging)


# ------------------------------------------------------------------ dedupe


def dedupe_updates(deliveries: DataFrame) -> DataFrame:
    """Per message id: first_seq, deliveries and user_name (a streaming-safe aggregation)."""
    p = parsed(deliveries).where(is_parseable(require_id=True))
    return p.groupBy(F.col("_m.id").alias("message_id")).agg(
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by(F.col("_m.user.screen_name"), F.col("seq")).alias("user_name"),
    )


def start_dedupe(
    spark: SparkSession, source: str, changes: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream the running per-id aggregates to a change log, one folder per batch id.

    Update mode emits only ids touched by the batch, with their cumulative
    values from the state store; a replayed batch overwrites its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    writer = (
        dedupe_updates(read_deliveries(spark, source))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _trigger(writer, available_now, None).start()


def current_dedupe(spark: SparkSession, changes: str) -> DataFrame:
    """Latest values per message id from the change log."""
    log = spark.read.parquet(changes)
    latest = log.groupBy("message_id").agg(F.max_by(F.struct("first_seq", "deliveries", "user_name"), "batch_id").alias("v"))
    return latest.select("message_id", "v.first_seq", "v.deliveries", "v.user_name")


# ------------------------------------------------------------------ hourly volume


def volume_changes(kept: DataFrame) -> DataFrame:
    """(day, message_id, hour, user_name): where the messages of new deliveries count from now on.

    A message counts once, by its delivery with the smallest seq, and an earlier
    one that arrives late may give it another hour or author.  So it has a row
    for each day that a delivery ever gave it, without an hour where it doesn't
    count.  The state keeps one small row per message for good, as a delivery
    of any age may still arrive.
    """
    hour = F.date_format("created_at", "yyyy-MM-dd HH:00:00")
    rows = kept.where("message_id IS NOT NULL").select("message_id", "seq", hour.alias("hour"), "user_name")
    messages = rows.groupBy("message_id").agg(F.min(F.struct("seq", "hour", "user_name")).alias("first"), F.collect_set(F.substring("hour", 1, 10)).alias("days"))
    counts_here = F.startswith("first.hour", "day")
    return messages.select(F.explode("days").alias("day"), "message_id", "first").select(
        "day", "message_id", *[F.when(counts_here, F.col(f"first.{c}")).alias(c) for c in ("hour", "user_name")]
    )


def start_hourly_volume(
    spark: SparkSession, source: str, out: str, checkpoint: str, keyword: str = "ocean", languages=("en",), max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep `out`/counts, the number of kept messages and of their authors per hour, up to date with the stream.

    A batch adds its changes by day below `out`/changes and rewrites the counts
    of just those days.  A batch that is run again replaces its own changes, so
    no message counts twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        replace = {"partitionOverwriteMode": "dynamic"}
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").options(**replace).partitionBy("day", "batch").parquet(f"{out}/changes")
        schema = "message_id long, hour string, user_name string, day string, batch long"
        known = batch.sparkSession.read.schema(schema).parquet(f"{out}/changes")
        days = known.where(F.col("batch") == batch_id).select("day").distinct()
        messages = known.join(F.broadcast(days), "day").groupBy("day", "message_id").agg(F.max(F.struct("batch", "hour", "user_name")).alias("now"))
        # Messages that left a day make a row of 0 without an hour, so a day that lost all of them is rewritten too.
        counts = messages.groupBy("day", "now.hour").agg(F.count("now.hour").alias("messages"), F.count_distinct("now.user_name").alias("authors"))
        counts.repartition("day").write.mode("overwrite").options(**replace).partitionBy("day").parquet(f"{out}/counts")

    kept = keep_messages(flatten_messages(read_deliveries(spark, source, max_files_per_trigger)), keyword, languages)
    writer = volume_changes(kept).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, None).start()


def read_hourly_volume(spark: SparkSession, out: str) -> DataFrame:
    """(hour, messages, authors) as the stream last left them."""
    counts = spark.read.schema("hour string, messages long, authors long, day string").parquet(f"{out}/counts").where("messages > 0")
    return counts.select(F.col("hour").cast("timestamp_ntz").alias("hour"), "messages", "authors")


# ------------------------------------------------------------------ incremental extract


def extract_new(spark: SparkSession, staging: str, checkpoint: str, out: str, run_id: str) -> DataFrame:
    """Rows of ``staging`` not handed out by an earlier run, each exactly once.

    The staged folder is read as a file stream; the checkpoint records
    which files were consumed.  Files that land during a run are left for
    the next one.  A batch that fails before its commit is replayed with
    the same files and overwrites its own output folder.
    """
    target = f"{out}/run={run_id}"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    q = (
        spark.readStream.schema(STAGED_SCHEMA)
        .parquet(staging)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    try:
        return spark.read.schema(STAGED_SCHEMA).parquet(target).select(*STAGED_SCHEMA.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # No batch ran, so the run folder does not exist: nothing new.
        return spark.createDataFrame([], STAGED_SCHEMA)


# ------------------------------------------------------------------ sentiment load


def scored(staged: DataFrame) -> DataFrame:
    """(user_name, text, sentiment) for staged messages; stateless, batch or stream."""
    return with_compound_score(staged.select("user_name", "text"), "text", "sentiment")


def start_sentiment_load(
    spark: SparkSession,
    staging: str,
    table: str,
    checkpoint: str,
    every: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Every ``every``, score newly staged messages and append them to a catalog table.

    Each batch carries its batch id; a replayed batch first deletes its own
    rows (overwrite of its partition), so retries do not duplicate rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if spark.catalog.tableExists(table):
            out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(table)
        else:
            out.write.partitionBy("batch_id").format("parquet").saveAsTable(table)

    writer = (
        scored(spark.readStream.schema(STAGED_SCHEMA).parquet(staging))
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _trigger(writer, available_now, every).start()


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Append rows to a relational table over JDBC, in batches of ``batch_size``."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties or {})

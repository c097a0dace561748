"""File scans and sinks: CSV, preamble text files, page folders, typed loads.

All scans are splittable Spark reads; file names and folder names are
taken from the ``_metadata.file_path`` column, never by listing files on
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A data line of a station file: four comma-separated integers, space padded.
STATION_LINE = r"^\s*-?\d+\s*,\s*-?\d+\s*,\s*-?\d+\s*,\s*-?\d+\s*$"


# NULL is an empty field, an empty text is ""; quotes in a text are doubled; outer spaces and line breaks stay.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def typed_load(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV files of `csv_sink` against declared types; a line that does not fit fails the job.

    Read every column: Spark does not check fields that a query leaves out.
    """
    # The reader turns texts equal to its null value into NULL, so that value is one that no text holds.
    read = spark.read.options(**CSV_FORMAT, multiLine=True, mode="FAILFAST", enforceSchema=False, nullValue="\0", emptyValue="")
    return read.schema(schema).csv(path)


# A number as it is usually written: no needless zero in front, no white space around it.
WHOLE = r"^-?(0|[1-9][0-9]*)\z"
DECIMAL = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def csv_without_types(spark: SparkSession, path: str) -> tuple[DataFrame, list[tuple[str, str, int, int]]]:
    """CSV files with a header line, and (column, type, present, missing) found from all their values.

    The type is the first that fits every present field: long, double, boolean
    (true or false in any case), else string; an empty field, quoted or not, is
    missing.  One pass over the files finds the types, and a second, when the
    rows are used, converts them.
    """
    read = spark.read.options(**CSV_FORMAT, multiLine=True, mode="FAILFAST", nullValue="", emptyValue="", inferSchema=False)
    raw = read.csv(path)
    counts = [F.count("*")]
    for name in raw.columns:
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        fits = {
            "long": value.rlike(WHOLE) & value.try_cast("long").isNotNull(),
            "double": value.rlike(DECIMAL) | value.isin("NaN", "Infinity", "-Infinity"),
            "boolean": F.lower(value).isin("true", "false"),
        }
        counts += [F.count(value), *[F.count_if(fit) for fit in fits.values()]]
    rows, *found = raw.agg(*[c.alias(f"c{k}") for k, c in enumerate(counts)]).first()
    columns = []
    for k, name in enumerate(raw.columns):
        present, *fitting = found[4 * k : 4 * k + 4]
        kind = next((t for t, n in zip(("long", "double", "boolean"), fitting, strict=True) if present and n == present), "string")
        columns.append((name, kind, present, rows - present))
    typed = raw.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).cast(kind).alias(name) for name, kind, *_ in columns])
    return typed, columns


def load_untyped_csv(spark: SparkSession, paths: dict[str, str], database: str) -> DataFrame:
    """Load CSV files into managed tables with the types found; one row per table and column, with its type and counts."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    report = []
    for table, path in paths.items():
        rows, columns = csv_without_types(spark, path)
        rows.write.mode("overwrite").saveAsTable(f"{database}.{table}")
        report += [(table, k + 1, *column) for k, column in enumerate(columns)]
    return spark.createDataFrame(report, "file_name string, position int, column_name string, type string, present long, missing long")


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files with a header line each."""
    df.write.mode(mode).options(**CSV_FORMAT, nullValue="", emptyValue='""').csv(path)


def preamble_scan(spark: SparkSession, path: str) -> DataFrame:
    """Station text files (preamble, header, then SOUID, DATE, TG, Q_TG lines) to typed rows.

    Lines are kept by pattern, not by position, so the files stay splittable;
    the station id comes from the file name ``TG_STAID<id>.txt``.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("_file"))
    data = lines.where(F.col("value").rlike(STATION_LINE))
    parts = F.split(F.regexp_replace(F.col("value"), r"\s+", ""), ",")
    return data.select(
        F.regexp_extract(F.col("_file"), r"TG_STAID0*(\d+)\.txt$", 1).cast("long").alias("station_id"),
        F.get(parts, 0).cast("long").alias("source_id"),
        F.get(parts, 1).cast("int").alias("date"),
        F.get(parts, 2).cast("int").alias("tg"),
        F.get(parts, 3).cast("int").alias("q_tg"),
    )


def corpus_scan(spark: SparkSession, root: str, suffix: str = ".html") -> DataFrame:
    """One row per saved page under ``root/<label>/<id><suffix>``: (artist, page_id, html)."""
    pages = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", f"*{suffix}")
        .text(root, wholetext=True)
        .select("value", F.col("_metadata.file_path").alias("_file"))
    )
    parts = F.split(F.col("_file"), "/")
    folder = F.element_at(parts, -2)
    name = F.element_at(parts, -1)
    return pages.select(
        F.url_decode(F.regexp_replace(folder, r"\+", "%2B")).alias("artist"),
        F.regexp_extract(name, r"^(\d+)", 1).cast("long").alias("page_id"),
        F.col("value").alias("html"),
    )

"""Session helpers: the shared folder for intermediate data, and tables written there.

Every executor must see what another one wrote, so intermediate data never
goes to a machine's own temporary folder.  It goes to the folder that
``spark.checkpoint.dir`` names or, where that is unset, below the warehouse.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate output.

    The first that is set: ``spark.checkpoint.dir``, the context's checkpoint
    folder, a folder below ``spark.sql.warehouse.dir``.  A warehouse on a local
    disk is shared only within one machine, so a session with remote executors
    gets an error instead.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if named:
        return named.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if urlparse(warehouse).scheme in ("", "file") and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{warehouse.rstrip('/')}/_scratch"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-path of the shared scratch folder."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to the shared folder and read it back: cuts lineage and survives lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitioned(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write `df` as Parquet with one folder per value of `column`, and read it back."""
    df.write.mode("overwrite").partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def partition_folder(column: str, value: str | None) -> str:
    """Name of the folder that `partitionBy` gives a string value."""
    escaped = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value or "")
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Those of the paths that exist, in whatever store they are."""
    path, conf = spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()
    store = path(paths[0]).getFileSystem(conf) if paths else None
    return [p for p in paths if store.exists(path(p))]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared folder: survives executor loss, unlike a local one."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{scratch_root(spark)}/checkpoints")
    return df.checkpoint(eager=True)

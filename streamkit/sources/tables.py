"""Locating and reading the Parquet tables a job runs on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The envelope a topic source returns for each record.
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

LINE_FEED = StructType(
    [
        StructField("line_no", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

# Sources that do not know their size report one near the largest long.
UNKNOWN_BYTES = 1 << 60


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (a ``<name>.parquet`` file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def _input_bytes(df: DataFrame) -> int:
    """The optimizer's estimate of the stored bytes behind ``df``; 0 if it has none."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    size = estimate if isinstance(estimate, int) else int(estimate.toString())
    return size if size < UNKNOWN_BYTES else 0


def spread(df: DataFrame, keys: list[str], task_bytes: int | None = None) -> DataFrame:
    """Hash-distribute a scan that has fewer splits than the session has task slots.

    Per-row work such as JSON parsing runs in as many tasks as the scan has
    splits.  A large input has many splits and is returned unchanged; a
    small file with a single row group would otherwise be parsed by one
    task.  Hashing on the record identity also co-locates redelivered
    copies, so a later de-duplication on that identity needs no shuffle.

    With ``task_bytes`` the rows go to at least one task for so many stored
    bytes.  Splits do not show this, because one row group is read by one task
    however many splits its file has.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
        tasks = max(slots, _input_bytes(df) // task_bytes + 1) if task_bytes else slots
    except Exception:
        # Sessions without RDD access (such as Spark Connect) keep the scan as it is.
        return df
    if splits >= tasks:
        return df
    return df.repartition(tasks, *keys)


def read_envelope(spark: SparkSession, base_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read a topic table, bound to the envelope schema by name.

    ``spread_rows=False`` skips ``spread`` for callers that shuffle the rows
    themselves before any per-row work.
    """
    # An object that repeats a key is valid JSON; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    env = read_table(spark, base_dir, name).select(*[f.name for f in ENVELOPE]).to(ENVELOPE)
    return spread(env, ["partition", "offset"]) if spread_rows else env


def read_feed(spark: SparkSession, base_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read a line feed ``(line_no, arrived_at, line)``."""
    feed = read_table(spark, base_dir, name).select(*[f.name for f in LINE_FEED])
    return spread(feed, ["line_no"]) if spread_rows else feed

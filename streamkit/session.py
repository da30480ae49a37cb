"""Session helpers: the shared checkpoint folder and tables written to it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Python workers get rows in batches of about this many bytes, however long their texts are.
BATCH_BYTES = 4 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be a shared folder set by the deployment.  Only a
    local-mode session without one gets a fresh private folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a SparkContext handle (such as Spark Connect) use the setting as it is.
        if configured:
            return configured
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    current = configured or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="streamkit-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def small_batches(spark: SparkSession) -> None:
    """Let this session send rows to Python workers in batches of about ``BATCH_BYTES``."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared checkpoint folder; what is written there goes when the JVM exits."""
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(target)
    files.deleteOnExit(target)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    This cuts the lineage, so lost executors never cause the work to be
    repeated, and keeps the columns compressed and prunable.  The files stay
    until the JVM exits, because the returned frame is lazy.
    """
    path = scratch_path(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

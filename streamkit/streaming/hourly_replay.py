"""Replaying a stored topic hour by hour through Spark's own watermark.

Spark moves its watermark between batches, so what it drops depends on where
batches are cut.  With one batch for each hour of broker time the cuts are
fixed, and the counts can be compared with those of the strict per-record
rule (``plans.event_windows``).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.time import utc_text
from streamkit.operators import records as R
from streamkit.session import scratch_path
from streamkit.sources.tables import read_envelope

# Event times run up to the end of the year 9999.
LAST_MS = 253_402_300_799_999
# Stored event times that one task of a batch reads, or keeps as state: some 40,000 records.
TASK_BYTES = 256 << 10


def write_hours(records: DataFrame, folder: str) -> int:
    """Write the ``time`` of each record as one file per hour, each file newer than the hour before it.

    A file stream takes files by their modification time.  A store that does
    not keep the times set here is refused, because batches would be mixed up.
    Small row groups let several tasks read one hour.  Returns the bytes of the largest hour.
    """
    spark = records.sparkSession
    # Copies share their hour, so removing them needs no further shuffle.
    times = records.repartition("hour").distinct().select("hour", "time")
    times.write.option("parquet.block.size", str(TASK_BYTES)).partitionBy("hour").parquet(folder)
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    hours = sorted((s.getPath() for s in files.listStatus(root) if s.isDirectory()), key=lambda path: path.getName())
    first = (int(time.time()) - len(hours)) * 1000
    largest = 0
    for i, hour in enumerate(hours):
        parts = [s.getPath() for s in files.listStatus(hour)]
        if len(parts) != 1:
            raise RuntimeError(f"{hour} holds {len(parts)} files, but one batch reads one file")
        files.setTimes(parts[0], first + i * 1000, -1)
        if files.getFileStatus(parts[0]).getModificationTime() != first + i * 1000:
            raise RuntimeError("the checkpoint folder does not keep modification times")
        largest = max(largest, files.getFileStatus(parts[0]).getLen())
    return largest


def watermark_counts_by_hour(spark: SparkSession, base_dir: str, size: str = "3 seconds", slide: str = "1 second") -> DataFrame:
    """Count student records per event time in sliding windows, as hourly batches with a zero-delay watermark emit them.

    A window is emitted once, when the watermark has passed its end; windows
    still open at the end of the topic are left out.
    """
    events = R.with_event_time(R.decode_value(R.of_topic(read_envelope(spark, base_dir, "student_topic"), R.STUDENT_TOPIC)))
    usable = F.col("is_object") & F.col("time_ok") & F.col("time").between(0, LAST_MS)
    # Records without a usable time stay, because an hour that holds only such records is a batch too.
    timed = events.select(utc_text(F.col("timestamp"), "yyyy-MM-dd HH").alias("hour"), "partition", "offset",
                          F.when(usable, F.col("time")).alias("time"))
    root = scratch_path(spark, "hourly")
    largest = write_hours(timed, f"{root}/hours")
    # The number of state partitions is fixed when a stream starts.  The state holds the last hours only,
    # so it follows the largest hour, in a session of its own.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(1 + largest // TASK_BYTES))
    session.conf.set("spark.sql.files.openCostInBytes", str(TASK_BYTES))
    stream = session.readStream.schema("time bigint").option("maxFilesPerTrigger", "1").parquet(f"{root}/hours")
    counts = (stream.where(F.col("time").isNotNull()).withColumn("at", F.timestamp_millis("time")).withWatermark("at", "0 seconds")
              .groupBy(F.window("at", size, slide), "time").agg(F.count("*").alias("n")))
    out = counts.select(F.unix_millis("window.start").alias("window_start_ms"), F.unix_millis("window.end").alias("window_end_ms"),
                        F.col("time").cast("string").alias("key"), "n")
    out.writeStream.outputMode("append").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start(
        f"{root}/windows", format="parquet").awaitTermination()
    return spark.read.schema(out.schema).parquet(f"{root}/windows")

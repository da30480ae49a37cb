"""Streaming jobs over line feeds and the live forms of the window counts.

* ``timed_word_sliding_counts`` - words of ``<epoch ms> <word>`` lines in
  event-time windows, with the exact per-line watermark (``streaming.windows``).
* ``arrival_word_counts`` - space-separated words in windows of their arrival
  time, with Spark's own watermark: arrival time only rises, so a zero delay
  loses nothing.
* ``wall_clock_word_counts`` - words in windows of the time the engine
  processes them.
* ``event_time_counts_live`` - event-time counts with Spark's watermark, for
  dashboards that accept Spark's per-micro-batch lateness rule.
* ``route_and_merge`` - tag student records, select two branches and merge
  them into one labelled stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamkit.functions.text import split_space
from streamkit.operators import records as R
from streamkit.operators import routing
from streamkit.plans import students as student_plans
from streamkit.plans.event_windows import timed_line_fields
from streamkit.streaming import changelog, windows
from streamkit.streaming.jobs import checkpoint_for
from streamkit.streaming.sources import read_feed_stream, read_topic_stream

# The years 1 to 9999 in epoch milliseconds.
TIMESTAMP_MS = (-62_135_596_800_000, 253_402_300_799_999)


def timed_line_rows(batch: DataFrame) -> DataFrame:
    """Raw timed lines with their feed order."""
    return batch.select("line_no", "arrived_at", "line")


def timed_words(batch: DataFrame) -> DataFrame:
    """Timed lines of a batch as ``line_no, time, key`` (the word); bad lines keep a reason and a null time."""
    p = timed_line_fields(batch)
    return p.select("line_no", F.when(F.col("reason").isNull(), F.col("t")).alias("time"),
                    F.col("word").alias("key"), "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"))


def timed_word_sliding_counts(spark: SparkSession, source: str, group: str, target: str,
                              size_ms: int = 2000, slide_ms: int = 1000, checkpoint_root: str | None = None,
                              available_now: bool = False, max_files_per_trigger: int | None = None
                              ) -> StreamingQuery:
    """Count words of timed lines in event-time windows with the exact zero-delay watermark."""
    stream = read_feed_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = windows.WindowCountWriter(target, timed_line_rows, ["line_no"], size_ms, slide_ms, prepare=timed_words)
    return windows.start(stream, writer, checkpoint_for(spark, group, checkpoint_root),
                         available_now=available_now)


def _window_columns(w: str = "window") -> list[F.Column]:
    return [F.unix_millis(F.col(f"{w}.start")).alias("window_start_ms"),
            F.unix_millis(F.col(f"{w}.end")).alias("window_end_ms")]


def _write(counts: DataFrame, target: str, checkpoint: str, mode: str, available_now: bool,
           trigger_ms: int = changelog.CHECKPOINT_MS) -> StreamingQuery:
    w = counts.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if mode == "append":
        w = w.format("parquet").option("path", target)
    else:
        def updates(batch: DataFrame, batch_id: int) -> None:
            changelog.write_once(batch, changelog.batch_folder(target, "updates", batch_id))
        w = w.foreachBatch(updates)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_ms} milliseconds")
    return w.start()


def arrival_word_counts(spark: SparkSession, source: str, group: str, target: str, size: str = "2 seconds",
                        slide: str = "1 second", checkpoint_root: str | None = None, available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count space-separated words per window of arrival time, emitting each window once it closes."""
    lines = read_feed_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    tokens = lines.select("arrived_at", F.explode(split_space(F.col("line"))).alias("word"))
    counts = (
        tokens.withWatermark("arrived_at", "0 seconds")
        .groupBy(F.window("arrived_at", size, slide), "word").count()
        .select(*_window_columns(), "word", F.col("count").alias("n"))
    )
    return _write(counts, target, checkpoint_for(spark, group, checkpoint_root), "append", available_now)


def wall_clock_word_counts(spark: SparkSession, source: str, group: str, target: str, size: str = "2 seconds",
                           slide: str = "1 second", checkpoint_root: str | None = None, available_now: bool = False,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count words per window of processing time; each batch writes the counts it changed.

    Processing time only rises, so windows leave the state once they have passed.
    """
    lines = read_feed_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    tokens = lines.select(F.current_timestamp().alias("processed_at"),
                          F.explode(split_space(F.col("line"))).alias("word"))
    counts = tokens.withWatermark("processed_at", "0 seconds").groupBy(F.window("processed_at", size, slide), "word").count().select(
        *_window_columns(), "word", F.col("count").alias("n"))
    return _write(counts, target, checkpoint_for(spark, group, checkpoint_root), "update", available_now)


def event_time_counts_live(spark: SparkSession, source: str, group: str, target: str, size: str = "3 seconds",
                           slide: str = "1 second", delay: str = "0 seconds", checkpoint_root: str | None = None,
                           available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Event-time counts per time value with Spark's watermark, in append mode.

    Spark advances the watermark between micro-batches, so which late pairs
    it drops depends on how batches are cut; ``streaming.event_counts`` gives
    the per-record rule instead.  Times outside the years 1 to 9999 are no
    timestamps and are left out.
    """
    stream = read_topic_stream(spark, source, group, max_files_per_trigger=max_files_per_trigger)
    s = R.with_student_fields(R.decode_value(R.of_topic(stream, R.STUDENT_TOPIC)))
    timed = s.where(F.col("is_object") & F.col("time_ok") & F.col("time").between(*TIMESTAMP_MS)).select(
        F.timestamp_millis("time").alias("event_time"), F.col("time").cast("string").alias("key"))
    counts = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", size, slide), "key").count()
        .select(*_window_columns(), "key", F.col("count").alias("n"))
    )
    return _write(counts, target, checkpoint_for(spark, group, checkpoint_root), "append", available_now)


def route_and_merge(spark: SparkSession, source: str, group: str, target: str, checkpoint_root: str | None = None,
                    available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Tag typed student records by name, select two branches and write the merged, labelled stream.

    Records that do not bind to a typed student go to quarantine with a reason.
    """
    def prepare(batch: DataFrame) -> DataFrame:
        return R.students(R.of_topic(batch, R.STUDENT_TOPIC), age_blank=0)

    def merged(parsed: DataFrame) -> DataFrame:
        tagged = student_plans.typed_students(parsed).withColumn("tags", student_plans.route_tags())
        return routing.route(tagged, "tags", student_plans.MERGED_BRANCHES).select(
            "partition", "offset", "branch", "id", "name", "age", "school", "subject", "time")

    def quarantine(parsed: DataFrame) -> DataFrame:
        _, time_ok = R.bound_time()
        reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
                  .when(~F.col("is_object"), F.lit("not_json_object"))
                  .when(F.col("age_bad"), F.lit("bad_age"))
                  .when(~time_ok, F.lit("bad_time")))
        bad = parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
        return R.one_per_record(bad.withColumn("value", F.col("value_text")), ["reason", "value"])

    stream = read_topic_stream(spark, source, group, max_files_per_trigger=max_files_per_trigger)
    writer = changelog.ChangeLogWriter(target, merged, quarantine, prepare=prepare)
    return changelog.start(stream, writer, checkpoint_for(spark, group, checkpoint_root), available_now=available_now)


def merged_records(spark: SparkSession, target: str) -> DataFrame:
    """The merged stream as written, one row per record and branch."""
    log = changelog.read_log(spark, target)
    return log.distinct()


def window_counts(spark: SparkSession, target: str) -> DataFrame:
    """Counts written by a window job: the file sink's rows, or the newest count of each window and word."""
    updates = os.path.join(target, "updates")
    if changelog.exists(spark, updates):
        # Counts only rise, so the largest is the newest.
        return spark.read.parquet(updates).groupBy("window_start_ms", "window_end_ms", "word").agg(F.max("n").alias("n"))
    return spark.read.parquet(target)


def flushed_counts(spark: SparkSession, target: str) -> DataFrame:
    """All windows of an exact window job once its input has ended."""
    return windows.finish(spark, target)


__all__ = [
    "arrival_word_counts",
    "event_time_counts_live",
    "flushed_counts",
    "merged_records",
    "route_and_merge",
    "space_delimited_word_counts",
    "timed_word_sliding_counts",
    "wall_clock_word_counts",
    "window_counts",
]


def space_delimited_word_counts(spark: SparkSession, source: str, group: str, target: str,
                                size: str = "2 seconds", slide: str = "1 second",
                                checkpoint_root: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Cut arriving text files into records at single spaces and count each record per processing-time window.

    Newlines stay inside records, as in one character stream; each batch
    writes the counts it changed, and windows that have passed leave the state.
    """
    from streamkit.streaming.sources import read_text_stream

    recs = read_text_stream(spark, source, line_sep=" ")
    counts = recs.withWatermark("arrived_at", "0 seconds").groupBy(F.window("arrived_at", size, slide), F.col("line").alias("word")).count().select(
        *_window_columns(), "word", F.col("count").alias("n"))
    return _write(counts, target, checkpoint_for(spark, group, checkpoint_root), "update", available_now)

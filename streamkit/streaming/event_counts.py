"""The event-time count job over the student topic, as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamkit.operators import records as R
from streamkit.plans.event_windows import ARRIVAL
from streamkit.streaming import windows
from streamkit.streaming.jobs import checkpoint_for
from streamkit.streaming.sources import read_topic_stream


def arrivals(batch: DataFrame) -> DataFrame:
    """Raw student records with their arrival order."""
    return R.of_topic(batch, R.STUDENT_TOPIC).select(
        F.unix_micros("timestamp").alias("_arrival_us"), "partition", "offset", "value")


def timed_keys(ranged: DataFrame) -> DataFrame:
    """Every record keyed by its event time as text; records without a usable time keep a reason."""
    s = R.with_event_time(R.decode_value(ranged))
    usable = F.col("is_object") & F.col("time_ok")
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(~F.col("is_object"), F.lit("not_json_object")) \
        .when(~F.col("time_ok"), F.lit("bad_time"))
    return s.select(*ARRIVAL, F.when(usable, F.col("time")).alias("time"),
                    F.col("time").cast("string").alias("key"), reason.alias("reason"),
                    F.when(~usable, F.col("value_text")).alias("value"))


def event_time_sliding_counts(spark: SparkSession, source: str, group: str, target: str,
                              size_ms: int = 3000, slide_ms: int = 1000, checkpoint_root: str | None = None,
                              available_now: bool = False, max_files_per_trigger: int | None = None
                              ) -> StreamingQuery:
    """Count records per event-time value in sliding windows with a zero-delay watermark."""
    stream = read_topic_stream(spark, source, group, max_files_per_trigger=max_files_per_trigger)
    writer = windows.WindowCountWriter(target, arrivals, ARRIVAL, size_ms, slide_ms, prepare=timed_keys)
    return windows.start(stream, writer, checkpoint_for(spark, group, checkpoint_root), available_now=available_now)

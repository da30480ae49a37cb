"""Event-time sliding counts as a restartable stream, exactly as one uninterrupted run.

Spark's built-in watermark advances between micro-batches, so what it drops
depends on where batches are cut.  This job applies the per-record rule
instead: a (record, window) pair is late when ``window_end - 1`` is at or
below the largest event time of every earlier record.  It keeps its own
state per batch id under ``<target>``:

* ``state/max`` - the largest event time seen so far, and the state's turn (one row);
* ``windows`` - the batch's window counts, partitioned by ``closed``: closed
  windows are emitted, open ones may still receive records;
* ``late`` - the side table of records that were late for all their windows.

Batch ``N`` reads the state written last, computes
watermarks for its records (the carried maximum plus the running maximum
within the batch, see ``operators.windows.prior_max``), adds kept pairs to
the open windows, and writes them to ``<target>/windows/batch_id=N``, marking
as closed those that can no longer change (``end - 1 <= max``).  A
replayed batch whose state is committed writes nothing; one that never
committed reads the same earlier state and writes the same folders.
``finish`` emits the still-open windows once the input has ended.  Several
streams may write to one target after each other, but not at the same time.

The result equals the batch query when micro-batches follow arrival order,
as they do for an ordered file feed or a single-partition topic.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamkit.operators import offset_ranges
from streamkit.operators.windows import dropped_records, late_flag, prior_max, sliding_counts
from streamkit.streaming import changelog

COUNT_SCHEMA = "window_start_ms bigint, window_end_ms bigint, key string, n bigint"
COUNT_COLUMNS = ["window_start_ms", "window_end_ms", "key", "n"]
# Window counts per batch, split by whether the window can still change.
WINDOW_SCHEMA = COUNT_SCHEMA + ", closed boolean"
STATE_SCHEMA = "max_ms bigint, turn bigint"


def _windows_of(spark: SparkSession, target: str, batch_id: int, closed: bool) -> DataFrame:
    folder = changelog.batch_folder(target, "windows", batch_id)
    rows = spark.read.schema(WINDOW_SCHEMA).parquet(folder)
    return rows.where(F.col("closed") == F.lit(closed)).select(*COUNT_COLUMNS)


def _newest_state(spark: SparkSession, target: str, batch_id: int | None = None):
    """The state written last, as a row with ``batch_id``, ``max_ms`` and its number ``turn``, or None.

    Whichever stream wrote it, the next batch takes it over, so a new stream
    on a target goes on with the windows that are open.
    """
    if batch_id is not None and batch_id % changelog.STREAM_BATCHES > 0 and changelog.stream_count(spark, target) < 2:
        # Micro-batch ids are consecutive, so a single stream's previous state is normally right there.
        direct = changelog.batch_folder(target, "state/max", batch_id - 1)
        if changelog.committed(spark, direct):
            return spark.read.schema(STATE_SCHEMA).parquet(direct).withColumn("batch_id", F.lit(batch_id - 1)).first()
    try:
        seen = spark.read.schema(STATE_SCHEMA + ", batch_id bigint").parquet(os.path.join(target, "state", "max"))
    except AnalysisException:
        return None
    return seen.orderBy(F.desc_nulls_last("turn"), F.desc("batch_id")).first()


class WindowCountWriter:
    """``foreachBatch`` function keeping exact watermark state across batches."""

    def __init__(self, target: str, records: Callable[[DataFrame], DataFrame], order: Sequence[str],
                 size_ms: int, slide_ms: int, prepare: Callable[[DataFrame], DataFrame] | None = None):
        """``records`` selects raw rows with the ``order`` columns; ``prepare`` parses them into ``time, key``.

        Parsing runs after the rows are range-partitioned on ``order``, once.
        When the prepared rows carry a ``reason`` column, rows with a null
        ``time`` are quarantined under ``<target>/quarantine`` instead of counted.
        """
        self.target = target
        self.records = records
        self.prepare = prepare
        self.order = list(order)
        self.size_ms = size_ms
        self.slide_ms = slide_ms

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_id = changelog.batch_number(spark, self.target, batch_id)
        if changelog.committed(spark, changelog.batch_folder(self.target, "state/max", batch_id)):
            # The batch finished before (its state is written last); a replay changes nothing.
            return
        topic = all(name in batch.columns for name in changelog.IDENTITY)
        if not topic:
            self.count(batch, batch_id)
            return
        # Offsets are read once, to leave out what came before and to note what came now.
        delivered = offset_ranges.ranges_of(batch).persist()
        try:
            self.count(changelog.first_deliveries(batch, self.target, batch_id, delivered), batch_id, delivered)
        finally:
            delivered.unpersist()

    def count(self, batch: DataFrame, batch_id: int, delivered: DataFrame | None = None) -> None:
        """Count the records of one batch; ``delivered`` holds the ranges of offsets to note with its state."""
        spark = batch.sparkSession
        prev = _newest_state(spark, self.target, batch_id)
        carried = None if prev is None else prev["max_ms"]
        if prev is None:
            open_counts = spark.createDataFrame([], COUNT_SCHEMA)
        else:
            open_counts = _windows_of(spark, self.target, prev["batch_id"], closed=False)
        recs = self.records(batch)
        scanned = prior_max(recs, self.order, "time", out="watermark_ms", drop_repeats=True, prepare=self.prepare)
        if "reason" in scanned.columns:
            # Rows without a usable time ride through the scan (they never raise the
            # watermark) and are written to quarantine from the checkpointed result.
            changelog.write_once(scanned.where(F.col("time").isNull()).drop("watermark_ms"),
                                 changelog.batch_folder(self.target, "quarantine", batch_id))
            marked = scanned.where(F.col("time").isNotNull()).drop("reason")
        else:
            marked = scanned
        if carried is not None:
            marked = marked.withColumn("watermark_ms", F.greatest("watermark_ms", F.lit(carried)))
        ident = [name for name in self.order if not name.startswith("_")]
        changelog.write_once(dropped_records(marked, ident, self.size_ms, self.slide_ms),
                             changelog.batch_folder(self.target, "late", batch_id))
        kept = ~late_flag(F.col("watermark_ms"), F.col("window_end_ms"))
        merged = sliding_counts(marked.select("key", "time", "watermark_ms"), F.col("time"), ["key"],
                                self.size_ms, self.slide_ms, kept, earlier=open_counts)
        batch_max = marked.agg(F.max("time")).first()[0]
        maxima = [m for m in (carried, batch_max) if m is not None]
        new_max = max(maxima) if maxima else None
        closed = F.lit(False) if new_max is None else (F.col("window_end_ms") - 1 <= F.lit(new_max))
        # One write: closed windows are emitted, open ones are the next batch's state.
        changelog.write_once(merged.withColumn("closed", closed), changelog.batch_folder(self.target, "windows", batch_id),
                             partition_by=["closed"])
        if delivered is not None:
            changelog.note_ranges(delivered, self.target, batch_id)
        turn = 0 if prev is None else (prev["turn"] or 0) + 1
        changelog.write_once(spark.createDataFrame([(new_max, turn)], STATE_SCHEMA),
                             changelog.batch_folder(self.target, "state/max", batch_id))


def start(stream: DataFrame, writer: WindowCountWriter, checkpoint: str, trigger_ms: int = changelog.CHECKPOINT_MS, available_now: bool = False) -> StreamingQuery:
    """Start the stream; copies of topic records that earlier batches brought are left out by the writer."""
    return changelog.start(stream, writer, checkpoint, trigger_ms=trigger_ms, available_now=available_now)


def emitted(spark: SparkSession, target: str) -> DataFrame:
    """Windows emitted so far, in the query's columns."""
    rows = spark.read.schema(WINDOW_SCHEMA + ", batch_id bigint").parquet(os.path.join(target, "windows"))
    return rows.where(F.col("closed")).select(*COUNT_COLUMNS)


def late_records(spark: SparkSession, target: str) -> DataFrame:
    """The side table: every record that was late for all its windows, with the watermark it met."""
    return spark.read.parquet(os.path.join(target, "late")).drop("batch_id")


def finish(spark: SparkSession, target: str) -> DataFrame:
    """All windows once the input has ended: those emitted plus the last open state."""
    done = emitted(spark, target)
    last = _newest_state(spark, target)
    if last is None:
        return done
    return done.unionByName(_windows_of(spark, target, last["batch_id"], closed=False))

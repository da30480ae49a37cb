"""Streaming feed jobs against their batch queries."""

import os

from pyspark.sql import functions as F

from streamkit.plans import students, text_feeds
from streamkit.sources.tables import read_envelope, read_table
from streamkit.streaming import feeds
from tests.compare import as_counter, assert_same
from tests.test_streaming import feed

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def feed_lines(lines, folder, parts=3):
    """Write a line feed as ``parts`` files in ``line_no`` order, one write per file."""
    cuts = lines.approxQuantile("line_no", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("line_no") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("line_no") <= F.lit(hi))
        lines.where(cond).orderBy("line_no").coalesce(1).write.mode("append").parquet(folder)


def test_arrival_counts_emit_closed_windows(spark, scratch_dir):
    src, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    lines = read_table(spark, DATA, "text_lines")
    feed_lines(lines, src)
    feeds.arrival_word_counts(spark, src, "arrival", target, checkpoint_root=scratch_dir, available_now=True,
                              max_files_per_trigger=1).awaitTermination()
    got = as_counter(feeds.window_counts(spark, target).select("window_start_ms", "window_end_ms", "word", "n").collect())
    batch = text_feeds.arrival_word_counts_by_line(spark, DATA)
    last_ms = lines.select(F.max(F.unix_millis("arrived_at"))).first()[0]
    assert got, "no window was emitted"
    expected = as_counter(batch.collect())
    # Every emitted window is final and equals the batch count.
    assert not (got - expected)
    # Windows that closed well before the end of the input are all emitted.
    closed = as_counter(batch.where(F.col("window_end_ms") <= F.lit(last_ms - 2000)).collect())
    assert not (closed - got)


def test_route_and_merge_stream(spark, scratch_dir):
    src, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    feed(read_envelope(spark, DATA, "student_topic"), src)
    feeds.route_and_merge(spark, src, "route", target, checkpoint_root=scratch_dir, available_now=True,
                          max_files_per_trigger=1).awaitTermination()
    assert_same(feeds.merged_records(spark, target).collect(), students.route_and_merge_students(spark, DATA).collect())


def test_space_delimited_stream_counts_every_record(spark, scratch_dir):
    src, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    # Made-up text for the test: double spaces make an empty record, newlines stay inside records.
    with open(os.path.join(src, "feed.txt"), "w") as fh:
        fh.write("a b\nc  d\ne")
    feeds.space_delimited_word_counts(spark, src, "space", target, checkpoint_root=scratch_dir,
                                      available_now=True).awaitTermination()
    got = feeds.window_counts(spark, target)
    totals = {r["word"]: r["n"] for r in got.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    assert totals == {"a": 2, "b\nc": 2, "": 2, "d\ne": 2}

"""Several streams on one target, chosen starts, and times at the ends of their range."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from streamkit.operators.history import versions
from streamkit.plans import event_windows, students
from streamkit.sources.tables import ENVELOPE, read_envelope, read_table
from streamkit.streaming import event_counts, feeds, windows
from tests.compare import assert_same
from tests.test_streaming import feed, run

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def halves(env):
    middle = env.select(F.unix_micros("timestamp").alias("us")).approxQuantile("us", [0.5], 0.0)[0]
    late = F.unix_micros("timestamp") > F.lit(int(middle))
    return env.where(~late), env.where(late)


def test_two_groups_count_windows_like_one_run(spark, scratch_dir):
    target = os.path.join(scratch_dir, "counts")
    for group, half in zip("ab", halves(read_envelope(spark, DATA, "student_topic")), strict=True):
        source = os.path.join(scratch_dir, group)
        feed(half, source, parts=2)
        run(event_counts.event_time_sliding_counts, spark, source, target, scratch_dir, group=group)
    assert_same(windows.finish(spark, target).collect(), event_windows.event_time_sliding_counts(spark, DATA).collect())


def test_times_at_the_ends_of_their_range(spark, scratch_dir):
    # Made-up records; the largest and smallest times of 64 bits lie in no window that fits them.
    at = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    times = [1_700_000_000_000, 2**63 - 1, -2**63, 1_700_000_000_001]
    rows = [(None, bytearray(json.dumps({"id": "1", "time": t}).encode()), "campus.student.events", 0, i, at + dt.timedelta(seconds=i))
            for i, t in enumerate(times)]
    topic = spark.createDataFrame(rows, ENVELOPE)
    topic.write.parquet(os.path.join(scratch_dir, "student_topic.parquet"))
    dropped = event_windows.dropped_late_records(spark, scratch_dir).collect()
    assert {r["offset"] for r in dropped} == {3}
    source, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "live")
    topic.write.parquet(source)
    feeds.event_time_counts_live(spark, source, "live", target, checkpoint_root=scratch_dir, available_now=True).awaitTermination()


@pytest.mark.parametrize("whole_parts", ["true", "false"])
def test_versions_of_a_busy_key(spark, whole_parts):
    # One key has nearly all changes and so lies in several ranges.
    rows = [("busy" if i % 50 else f"k{i}", i, i // 7 % 3 if i % 5 else None, i % 2 == 0, "x" * (i // 90), i % 4 == 1) for i in range(900)]
    expected, state, n = [], {}, {}
    for key, i, a, a_sent, b, b_sent in rows:
        old = state.get(key)
        new = (a if a_sent else old and old[0], b if b_sent else old and old[1])
        if new != old:
            n[key] = n.get(key, 0) + 1
            expected.append([key, n[key], *new, i, None])
        state[key] = new
    following = {(r[0], r[1]): r[4] for r in expected}
    expected = [(*r[:5], following.get((r[0], r[1] + 1))) for r in expected]
    changes = spark.createDataFrame(rows, "id string, at long, a int, a__sent boolean, b string, b__sent boolean").withColumn(
        "order", F.struct(F.col("at").alias("timestamp")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", whole_parts)
    try:
        assert_same(versions(changes.union(changes), "id", ["a", "b"]).collect(), expected)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

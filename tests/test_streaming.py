"""Streaming jobs equal their batch queries, survive restarts, and ignore replayed batches."""

import os

import pytest
from pyspark.sql import functions as F

from streamkit.plans import students, topics
from streamkit.sources.tables import read_envelope, read_table
from streamkit.streaming import  landing, publish
from streamkit.streaming.publish import student_messages
from tests.compare import assert_same

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def feed(env, folder, parts=3):
    """Write the topic as ``parts`` files in broker-time order, one write per file."""
    us = F.unix_micros("timestamp")
    cuts = env.select(us.alias("us")).approxQuantile("us", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (us > F.lit(int(lo)))
        if hi is not None:
            cond = cond & (us <= F.lit(int(hi)))
        env.where(cond).coalesce(1).write.mode("append").parquet(folder)


def drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run(job, spark, source, target, root, group="g"):
    job(spark, source, group, target, checkpoint_root=root, available_now=True,
        max_files_per_trigger=1).awaitTermination()


def test_raw_landing_once_across_restart(spark, scratch_dir):
    srcs = []
    for name in ("student_topic", "boxoffice_topic"):
        folder = os.path.join(scratch_dir, name)
        feed(read_envelope(spark, DATA, name), folder, parts=2)
        srcs.append(folder)
    target = os.path.join(scratch_dir, "landed")
    landing.land_raw(spark, srcs, "landing", target, checkpoint_root=scratch_dir, available_now=True,
                     max_files_per_trigger=1).awaitTermination()
    landing.land_raw(spark, srcs, "landing", target, checkpoint_root=scratch_dir,
                     available_now=True).awaitTermination()
    assert_same(landing.landed(spark, target).collect(), topics.topic_raw_landing(spark, DATA).collect())
    dts = {d.split("=")[1] for d in os.listdir(target) if d.startswith("dt=")}
    assert dts == {r["dt"] for r in topics.topic_raw_landing(spark, DATA).select("dt").distinct().collect()}


def test_published_messages(spark):
    msgs = student_messages(read_table(spark, DATA, "student_table"), "t").collect()
    assert all(m["key"] is None and m["topic"] == "t" for m in msgs)
    assert len(msgs) == read_table(spark, DATA, "student_table").count()


def test_publish_stream_does_not_republish_after_restart(spark, scratch_dir):
    table = read_table(spark, DATA, "student_table")
    source, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "msgs")
    table.coalesce(1).write.mode("append").parquet(source)

    def run_once():
        publish.publish_students(spark, source, "publisher", target, "campus.student.events",
                                 checkpoint_root=scratch_dir, available_now=True).awaitTermination()
    run_once()
    run_once()
    table.coalesce(1).write.mode("append").parquet(source)
    run_once()
    got = spark.read.parquet(target)
    assert got.count() == 2 * table.count()
    assert got.where("key is not null").count() == 0

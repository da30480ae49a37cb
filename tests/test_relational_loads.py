"""Relational loads against a stand-in connection, late records and hourly batches."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamkit.plans import event_windows, students
from streamkit.sources.tables import read_envelope, read_table
from streamkit.streaming import hourly_replay
from tests.compare import assert_same
from tests.test_oracles import run_sql
from tests.test_streaming import  run

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
UPDATED = ["age", "school", "subject"]


class StandIn:
    """Keeps the table, stages and ledger in memory; a statement takes effect when its transaction commits."""

    def __init__(self, table, failures=0):
        self.table, self.failures = table, failures
        self.stages, self.ledger, self.pending, self.applied = {}, set(), [], []

    def write_stage(self, rows, stage):
        self.stages[stage] = [r.asDict() for r in rows.collect()]

    def connect(self, spark):
        return self

    createStatement = lambda self: self
    setAutoCommit = lambda self, on: None
    close = lambda self: self.pending.clear()
    rollback = lambda self: self.pending.clear()
    next = lambda self: True

    def executeQuery(self, sql):
        self.asked = sql.partition(" WHERE ")[2]
        return self

    def getLong(self, column):
        return int(self.asked in self.ledger)

    def execute(self, sql):
        if not sql.startswith("CREATE TABLE IF NOT EXISTS"):
            self.pending.append(sql)

    def commit(self):
        if self.failures:
            self.failures -= 1
            raise ConnectionError("made up: the connection broke before the commit")
        for sql in self.pending:
            stage = next((rows for name, rows in self.stages.items() if f"{name} " in f"{sql} " or f"{name}." in sql), None)
            if sql.startswith("INSERT INTO students_batches"):
                stream, batch = sql.partition("VALUES (")[2].rstrip(")").split(", ")
                self.ledger.add(f"stream_id = {stream} AND batch_id = {batch}")
            elif sql.startswith("DELETE FROM students "):
                names = {r["name"] for r in stage}
                self.table = [r for r in self.table if r["name"] not in names]
            elif sql.startswith("INSERT INTO students "):
                self.table += stage
                self.applied.append(len(stage))
            elif sql.startswith("UPDATE students SET "):
                new = {r["name"]: {c: r[c] for c in UPDATED} for r in stage}
                self.table = [r | new.get(r["name"], {}) for r in self.table]
            else:
                raise AssertionError(sql)
        self.pending.clear()


def test_a_busy_hour_is_stored_for_several_tasks(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "hours")
    records = spark.range(300_000).selectExpr("'2024-03-06 08' AS hour", "0 AS partition", "id AS offset", "id * 7 AS time")
    largest = hourly_replay.write_hours(records, folder)
    [stored] = glob.glob(os.path.join(folder, "hour=*", "part-*"))
    assert pq.ParquetFile(stored).metadata.num_row_groups > 2
    assert largest == os.path.getsize(stored)


def test_hourly_batches_count_as_the_rule_says(spark, scratch_dir):
    # Seven hours, one of them with unusable records only, which still is a batch.
    hour = F.hour("timestamp")
    env = read_envelope(spark, DATA, "student_topic").where((F.to_date("timestamp") == "2024-03-06") & hour.between(8, 14))
    value = F.when(hour == 11, F.lit("made-up text, not JSON").cast("binary")).otherwise(F.col("value"))
    env.withColumn("value", value).coalesce(1).write.parquet(os.path.join(scratch_dir, "student_topic.parquet"))
    store = os.path.join(scratch_dir, "student_topic.parquet")
    os.symlink(next(e.path for e in os.scandir(store) if e.name.startswith("part-")), os.path.join(scratch_dir, "one.parquet"))
    sql = event_windows.HOURLY_BATCH_COUNTS_SQL.replace("student_topic", "one")
    got = hourly_replay.watermark_counts_by_hour(spark, scratch_dir).collect()
    assert got
    assert_same(got, run_sql(scratch_dir, sql, ["one"]))

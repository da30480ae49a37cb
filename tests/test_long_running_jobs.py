"""Jobs that run for long: folded change logs, level state, labelled lines and parsed trees with quarantine."""

import os

import pytest
from pyspark.sql import functions as F

from streamkit.operators.records import STUDENT_TOPIC
from streamkit.plans import students
from streamkit.sources.tables import read_table
from streamkit.streaming import feeds
from tests.test_feeds import feed_lines
from tests.test_streaming import  run

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_passed_windows_leave_the_state(spark, scratch_dir):
    source, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    lines = read_table(spark, DATA, "text_lines")
    feed_lines(lines, source, parts=5)
    query = feeds.wall_clock_word_counts(spark, source, "g", target, "50 milliseconds", "50 milliseconds", checkpoint_root=scratch_dir,
                                         available_now=True, max_files_per_trigger=1)
    query.awaitTermination()
    held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    written = feeds.window_counts(spark, target)
    assert len(held) >= 5 and held[-1] < written.count() / 2
    assert written.agg(F.sum("n")).first()[0] == lines.select(F.explode(feeds.split_space(F.col("line")))).count()

"""Streams write every record once, whatever the order and however often it is delivered."""

import os

from pyspark.sql import functions as F

from streamkit.plans import topics
from streamkit.sources.tables import read_envelope
from streamkit.streaming import landing
from tests.compare import assert_same

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_partitions_delivered_one_after_another_all_land(spark, scratch_dir):
    env = read_envelope(spark, DATA, "student_topic")
    source, target = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "landed")
    parts = sorted(r[0] for r in env.select("partition").distinct().collect())
    for some in (parts[-1:], parts[:-1]):
        env.where(F.col("partition").isin(some)).write.mode("append").parquet(source)
        landing.land_raw(spark, [source], "landing", target, scratch_dir, available_now=True).awaitTermination()
    expected = topics.topic_raw_landing(spark, DATA).join(env.select("topic").distinct(), "topic", "left_semi")
    columns = ["topic", "partition", "offset", "dt"]
    assert_same(landing.landed(spark, target).select(columns).collect(), expected.select(columns).collect())

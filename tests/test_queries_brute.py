"""Each query against its plain-Python statement, over the small and the odd tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from streamkit.plans import cells, students, topics
from tests import brute

SETS = [d for d in ("odd", "sf0.001") if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], d))]


@pytest.mark.parametrize("data", SETS)
def test_published_json(spark, data):
    base = os.path.join(os.environ["TEST_DATA_DIR"], data)
    actual = [(r["topic"], r["key"], json.loads(r["value"])) for r in topics.publish_student_json(spark, base).collect()]
    expected = brute.publish_student_json(base)
    def key(r):
        return json.dumps(r[2], sort_keys=True)

    assert sorted(actual, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("data", SETS)
def test_json_key_value(spark, data):
    base = os.path.join(os.environ["TEST_DATA_DIR"], data)
    df = topics.topic_json_key_value(spark, base)
    got = df.select("partition", "offset", F.to_json("key_json").alias("k"), F.to_json("value_json").alias("v")).collect()
    actual = {(r["partition"], r["offset"]): (None if r["k"] is None else json.loads(r["k"]),
                                              None if r["v"] is None else json.loads(r["v"])) for r in got}
    expected = {}
    for r in brute.topic_records(base, "student_topic", brute.STUDENT_TOPIC):
        try:
            k = None if r["key"] is None else json.loads(brute.text_of(r["key"]))
            v = None if r["value"] is None else json.loads(brute.text_of(r["value"]))
        except ValueError:
            continue
        expected[(r["partition"], r["offset"])] = (k, v)
    assert actual == expected

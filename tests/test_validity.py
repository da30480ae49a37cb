"""Only valid records count: one JSON value, plain numerals, times and zones at their limits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamkit.functions import json as J
from streamkit.functions.time import utc_text, utc_text_to_ms, window_starts
from streamkit.operators import records as R

# Made-up values, several of them deliberately malformed.
VALUES = [
    (b'{"id":"a","age":"17"}', True),
    (b' {"id":"a"} \n', True),
    (b'{"id":"a"}{"id":"b"}', False),
    (b'{"id":"a"} trailing', False),
    (b'{"id":"a"},"~end~"', False),
    (b'{"id":"a"', False),
    (b'[1,2]', False),
    (b"", False),
    (b'{"id":"\xff"}', False),
    (None, False),
]


def test_only_one_valid_object_counts(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(VALUES)], "i int, value binary")
    got = {r["i"]: bool(r["ok"]) for r in R.decode_value(df).select("i", F.col("is_object").alias("ok")).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(VALUES)}


def test_last_of_repeated_keys_counts(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(b'{"id":"a","id":"b"}',)], "value binary")
    assert R.decode_value(df).select(J.field_text(F.col("doc"), F.col("value_text"), "id")).first()[0] == "b"


def test_numeral_with_line_break_is_bad(spark):
    df = spark.createDataFrame([(b'{"age":"17\\n","time":"5\\n"}',)], "value binary")
    s = R.with_student_fields(R.decode_value(df)).first()
    assert s["age_bad"] and not s["time_ok"]


@pytest.mark.parametrize("t", [2**63 - 1, -(2**63), 2**63 - 2000, 0])
def test_windows_at_extreme_times(spark, t):
    got = spark.range(1).select(window_starts(F.lit(t).cast("bigint"), 3000, 1000)).first()[0]
    last = t - t % 1000
    assert got == [s for s in (last - 2000, last - 1000, last) if -(2**63) <= s and s + 3000 < 2**63]


@pytest.mark.parametrize("hour", ["2024-03-10 06:30:00", "2024-03-10 07:30:00", "2024-11-03 05:30:00", "2024-11-03 06:30:00"])
def test_utc_text_on_clock_change_days(spark, hour):
    zone = spark.conf.get("spark.sql.session.timeZone")
    ms = int(dt.datetime.fromisoformat(hour + "+00:00").timestamp() * 1000)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(F.timestamp_millis(F.lit(ms)).alias("t")).select(
            utc_text(F.col("t")), utc_text(F.col("t"), "yyyy-MM-dd"), utc_text_to_ms(F.lit(hour))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (hour, hour[:10], ms)

"""Monitoring queries against plain-Python statements."""

import os

import pytest

from streamkit.plans import event_windows, monitoring
from tests import brute
from tests.compare import assert_same


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_quarantine_reason_counts(spark, data):
    base = os.path.join(os.environ["TEST_DATA_DIR"], data)
    assert_same(monitoring.quarantine_reason_counts(spark, base).collect(), brute.quarantine_reason_counts(base))


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_event_lag_profile(spark, data):
    base = os.path.join(os.environ["TEST_DATA_DIR"], data)
    got = {r["hour_start_ms"]: r for r in monitoring.event_lag_profile(spark, base).collect()}
    expected = brute.event_lag_stats(base)
    assert set(got) == set(expected)
    for hour, (n, lo, hi, over, lags) in expected.items():
        r = got[hour]
        assert (r["records"], r["min_lag_ms"], r["max_lag_ms"], r["over_minute"]) == (n, lo, hi, over)
        # The quantiles are estimates: each must be a lag that occurs, within the stated rank accuracy.
        for q, col in zip(monitoring.LAG_QUANTILES, ("p50_lag_ms", "p90_lag_ms", "p99_lag_ms")):
            assert r[col] in lags
            rank = lags.index(r[col])
            assert abs(rank - q * n) <= max(1, n / monitoring.LAG_ACCURACY) + lags.count(r[col])


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_topic_ingest_rate(spark, data):
    base = os.path.join(os.environ["TEST_DATA_DIR"], data)
    assert_same(monitoring.topic_ingest_rate(spark, base).collect(), brute.topic_ingest_rate(base))


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_dropped_late_records(spark, data):
    base = os.path.join(os.environ["TEST_DATA_DIR"], data)
    assert_same(event_windows.dropped_late_records(spark, base).collect(), brute.dropped_late_records(base))
    summary = {(r["partition"], r["offset"]) for r in event_windows.late_record_summary(spark, base).collect()
               if r["dropped"]}
    assert summary == {(p, o) for p, o, *_ in brute.dropped_late_records(base)}

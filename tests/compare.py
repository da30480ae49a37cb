"""Multiset comparison of Spark rows with expected tuples."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(map(norm, v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    return v


def as_counter(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(actual_rows, expected_rows, limit=5):
    a, e = as_counter(actual_rows), as_counter(expected_rows)
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    return extra, missing, sum(a.values()), sum(e.values())


def assert_same(actual_rows, expected_rows):
    extra, missing, na, ne = diff(actual_rows, expected_rows)
    assert not extra and not missing, f"rows {na} vs {ne}\nextra: {extra}\nmissing: {missing}"


def json_value(v):
    return json.loads(v) if isinstance(v, str) else v

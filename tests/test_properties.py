"""Property tests on generated inputs."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamkit.functions.text import split_space, words
from streamkit.functions.time import window_starts
from streamkit.operators import records as R
from streamkit.operators.stores import replace_by_key, upsert_fields
from streamkit.operators.windows import prior_max, sliding_counts
from streamkit.plans.text_feeds import space_records
from streamkit.sources.tables import ENVELOPE
from tests import brute

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

lines = st.text(alphabet=st.sampled_from(list("ab  \tZé北_,9")), max_size=12)


@SETTINGS
@given(st.lists(lines, min_size=1, max_size=20))
def test_tokenisers_match_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = df.select(split_space(F.col("line")).alias("s"), words(F.col("line")).alias("w")).collect()
    assert [r["s"] for r in got] == [brute.split_space(t) for t in texts]
    assert [r["w"] for r in got] == [[w for w in re.split(r"[^A-Za-z0-9_]+", t.lower()) if w] for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=40), st.integers(1, 6))
def test_prior_max_is_running_max_of_earlier_rows(spark, values, ranges):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v long")
    got = {r["k"]: r["p"] for r in prior_max(df, ["k"], "v", out="p", ranges=ranges).collect()}
    best = None
    for i, v in enumerate(values):
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)


@SETTINGS
@given(st.lists(st.integers(-10_000, 10_000), min_size=1, max_size=30), st.sampled_from([(3000, 1000), (2000, 1000),
                                                                                         (1000, 1000)]))
def test_window_counts_sum_to_rows_times_windows(spark, times, shape):
    size, slide = shape
    df = spark.createDataFrame([(t, "k") for t in times], "t long, key string")
    total = sliding_counts(df, F.col("t"), ["key"], size, slide).agg(F.sum("n")).first()[0]
    assert total == len(times) * size // slide


changes = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 9))),
                   min_size=1, max_size=25)


MISSING = object()
ages = st.one_of(st.integers(-300, 300), st.floats(-300, 300, allow_nan=False).map(lambda x: round(x, 2)),
                 st.integers(-300, 300).map(str), st.sampled_from(["", "unknown", "17.5", " 17", None, True, MISSING]))
times = st.one_of(st.integers(0, 2**41), st.integers(0, 2**41).map(str),
                  st.sampled_from(["n/a", "", None, 1.5, MISSING]))
names = st.one_of(st.text(alphabet=st.sampled_from(list("aZ é北\"\\")), max_size=5), st.none(), st.just(MISSING),
                  st.integers(0, 99))


@SETTINGS
@given(st.lists(st.tuples(ages, times, names), min_size=1, max_size=20))
def test_json_typing_matches_rules(spark, records):
    texts = []
    for age, time, name in records:
        doc = {k: v for k, v in (("age", age), ("time", time), ("name", name)) if v is not MISSING}
        texts.append(json.dumps(doc, ensure_ascii=False))
    rows = [(None, bytearray(t.encode()), "t", 0, i, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
            for i, t in enumerate(texts)]
    got = R.students(spark.createDataFrame(rows, ENVELOPE), topic="t").orderBy("offset").collect()
    for g, text in zip(got, texts):
        doc = brute.loads(text)
        age, bad = brute.fage(doc, None)
        t, ok, _ = brute.ftime(doc)
        assert (g["age_bad"], g["age"] if not bad else None) == (bad, age), text
        assert (g["time_ok"], g["time"]) == (ok, t), text
        assert g["name"] == brute.ftext(doc, "name"), text


feed_lines = st.lists(st.text(alphabet=st.sampled_from(list("ab  \t")), max_size=6), min_size=1, max_size=15)


@SETTINGS
@given(feed_lines)
def test_space_records_match_one_character_stream(spark, lines):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(milliseconds=700 * i), line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_no long, arrived_at timestamp, line string")
    got = sorted((r["word"], r["t"]) for r in space_records(df).collect())
    text, owner = "", []
    for i, line in enumerate(lines):
        text += line + "\n"
        owner.extend([i] * (len(line) + 1))
    expected, start = [], 0
    while True:
        j = text.find(" ", start)
        if j < 0:
            if start < len(text):
                expected.append((text[start:], owner[-1]))
            break
        word = text[start:j]
        expected.append((word, owner[j - 1] if word else owner[j]))
        start = j + 1
    base_ms = int(base.timestamp() * 1000)
    assert got == sorted((w, base_ms + 700 * i) for w, i in expected)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(-20, 20)), st.integers(1, 3)),
                min_size=1, max_size=25), st.integers(1, 4))
def test_prior_max_drops_copies_across_arrow_batches(spark, rows, ranges):
    # Each (key, value) appears ``copies`` times, keys repeat only as copies.
    seen, data = set(), []
    for key, value, copies in rows:
        if key in seen:
            continue
        seen.add(key)
        data.extend([(key, value)] * copies)
    df = spark.createDataFrame(data, "k long, v long")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = sorted((r["k"], r["p"]) for r in prior_max(df, ["k"], "v", out="p", drop_repeats=True,
                                                         ranges=ranges).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    expected, best = [], None
    for key in sorted(seen):
        expected.append((key, best))
        value = dict(data)[key]
        if value is not None:
            best = value if best is None else max(best, value)
    assert got == expected


@SETTINGS
@given(st.lists(st.integers(-10_000, 10_000), min_size=1, max_size=20),
       st.sampled_from([(2500, 1000), (3000, 1000), (1000, 500), (700, 700)]))
def test_window_starts_match_rule(spark, times, shape):
    size, slide = shape
    df = spark.createDataFrame([(t,) for t in times], "t long")
    got = [r[0] for r in df.select(window_starts(F.col("t"), size, slide)).collect()]
    for t, starts in zip(times, got):
        expected = [s for s in range(t - size - slide, t + slide) if s % slide == 0 and s <= t < s + size]
        assert starts == expected


field_values = st.one_of(st.just(MISSING), st.none(), st.integers(0, 5))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "3"]), field_values, field_values), min_size=1, max_size=20))
def test_partial_upsert_equals_applying_records_in_order(spark, records):
    target = spark.createDataFrame([("1", 7, 8, "keep"), ("9", 1, 1, "other")],
                                   "id string, a int, b int, note string")
    rows = [(i, key, None if a is MISSING else a, a is not MISSING, None if b is MISSING else b, b is not MISSING)
            for i, (key, a, b) in enumerate(records)]
    changes = spark.createDataFrame(rows, "order long, id string, a int, a__sent boolean, b int, b__sent boolean")
    got = sorted(tuple(r) for r in upsert_fields(target, changes, "id", ["a", "b"], F.col("order")).collect())
    state = {"1": {"a": 7, "b": 8, "note": "keep"}, "9": {"a": 1, "b": 1, "note": "other"}}
    for _, key, a, a_sent, b, b_sent in rows:
        doc = state.setdefault(key, {"a": None, "b": None, "note": None})
        if a_sent:
            doc["a"] = a
        if b_sent:
            doc["b"] = b
    expected = sorted((k, d["a"], d["b"], d["note"]) for k, d in state.items())
    assert got == expected


number_texts = st.one_of(
    st.integers(-10**6, 10**6).map(str),
    st.tuples(st.integers(-9999, 9999), st.integers(0, 999)).map(lambda p: f"{p[0]}.{p[1]:03d}"),
    st.tuples(st.integers(1, 99), st.integers(-5, 5)).map(lambda p: f"{p[0]}.5e{p[1]}"),
    st.sampled_from(["1.50", "-0.0", "12345678.90", "0.10", "1E3", "2.50"]),
)


@SETTINGS
@given(st.lists(st.tuples(number_texts, st.one_of(st.none(), number_texts), st.booleans()), min_size=1, max_size=15))
def test_numbers_keep_their_written_text(spark, cases):
    # A nested repeat of the key with an equal value spelt differently is the documented blind spot.
    assume(all(n is None or q or float(n) != float(t) or n == t for t, n, q in cases))
    texts = []
    for top, nested, quoted in cases:
        parts = []
        if nested is not None:
            # A nested object repeating the key before the top-level field.
            parts.append(f'"meta": {{"totalBox": {nested}}}')
        parts.append(f'"totalBox": "{top}"' if quoted else f'"totalBox":{top}')
        texts.append("{" + ", ".join(parts) + "}")
    rows = [(None, bytearray(t.encode()), "t", 0, i, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
            for i, t in enumerate(texts)]
    got = R.boxoffice(spark.createDataFrame(rows, ENVELOPE), topic="t").orderBy("offset").collect()
    for g, text in zip(got, texts):
        assert g["totalBox"] == brute.ftext(brute.loads(text), "totalBox"), text

"""Reports against plain-Python statements of their rules."""

import os
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from streamkit.operators import records as R
from streamkit.operators.history import versions
from streamkit.plans import reports, students
from streamkit.sources.tables import ENVELOPE
from tests import brute as B
from tests.compare import assert_same


def hour(at):
    return at.replace(minute=0, second=0, microsecond=0)


def student_activity_sessions(base):
    times = defaultdict(list)
    for r in B._timed_students(base):
        student = B.as_object(r["value"]).get("id")
        if isinstance(student, str) and 0 <= r["t"] <= 253402300799999:
            times[student].append((r["t"], r["subject"]))
    out = []
    for student, events in times.items():
        found = []
        for t, subject in sorted(events, key=lambda e: e[0]):
            if not found or t - found[-1][-1][0] >= 1_800_000:
                found.append([])
            found[-1].append((t, subject))
        out += [(student, f[0][0], f[-1][0], len(f), len({s for _, s in f} - {None})) for f in found]
    return out


def name_key_collisions(base):
    ids = defaultdict(list)
    for r in sorted(B.topic_records(base, "student_topic", B.STUDENT_TOPIC), key=B.order):
        doc = B.as_object(r["value"]) or {}
        if B.ftext(doc, "id") is not None and B.ftext(doc, "name") is not None:
            ids[B.ftext(doc, "name")].append(B.ftext(doc, "id"))
    return [(n, len(set(i)), len(i), sum(a != b for a, b in zip(i, i[1:]))) for n, i in ids.items() if len(set(i)) > 1]


def student_store_drift(base):
    def fields(r, names):
        return tuple(r[n] for n in names)

    rest = ("age", "school", "subject")
    table = {r["name"]: fields(r, rest) for r in B.rows(base, "student_table")}
    docs = {r["id"]: fields(r, ("name", *rest)) for r in B.rows(base, "student_docs")}
    hashed = {r["field"]: r["value"] for r in B.rows(base, "channel_hash") if r["hash"] == "channel_code"}
    named = B.last_by(B.students(base, 0, ("name",)), lambda r: r["name"])
    known = B.last_by(B.students(base, None, ("id",)), lambda r: r["id"])
    sent = {"table": ({k: fields(r, rest) for k, r in named.items()}, table),
            "index": ({k: fields(r, ("name", *rest)) for k, r in known.items()}, docs),
            "hash": ({k: "::".join("null" if x is None else str(x) for x in fields(r, rest)) for k, r in named.items()}, hashed)}
    return [(store, k, "stale" if k in held else "missing") for store, (new, held) in sent.items() for k, v in new.items()
            if k not in held or held[k] != v]


def boxoffice_hourly_takings(base):
    per = defaultdict(list)
    for r in sorted(B.topic_records(base, "boxoffice_topic", B.BOX_TOPIC), key=B.order):
        doc = B.as_object(r["value"]) or {}
        day = re.fullmatch(r"([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2})", B.ftext(doc, "queryDate") or "")
        total = doc.get("totalBox")
        if isinstance(total, str) and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", total):
            continue
        try:
            day, total = date(int(day[1]), int(day[3]), int(day[4])), Decimal(B.ftext(doc, "totalBox"))
        except (TypeError, ValueError, ArithmeticError):
            continue
        if abs(total) < 10**15:
            per[day, hour(r["timestamp"])].append(total.quantize(Decimal("0.01"), ROUND_HALF_UP))
    out, last = [], {}
    for (day, at), totals in sorted(per.items()):
        out.append((day, at, len(totals), totals[-1], totals[-1] - last.get(day, 0)))
        last[day] = totals[-1]
    return out


def hourly_top_words(base):
    counts = defaultdict(Counter)
    for r in B.rows(base, "text_lines"):
        counts[hour(r["arrived_at"])].update(B.words(r["line"]))
    ranked = [(at, 1 + sum(m > n for m in c.values()), w, n) for at, c in counts.items() for w, n in c.items()]
    return [r for r in ranked if r[1] <= 10]


def retry_topic_join(base):
    good = []
    for r in B.distinct(B.rows(base, "student_topic"), ("topic", "partition", "offset")):
        doc = B.as_object(r["value"]) or {}
        if isinstance(doc.get("id"), str) and not B.fage(doc, None)[1] and B.ftime(doc)[1]:
            good.append((r, doc["id"], B.ftime(doc)[0], [B.ftext(doc, "name"), B.fage(doc, None)[0], B.ftext(doc, "school"), B.ftext(doc, "subject")]))
    mains = defaultdict(list)
    for g in good:
        if g[0]["topic"] == B.STUDENT_TOPIC:
            mains[g[1]].append(g)
    out = []
    for r, student, t, new in good:
        if r["topic"] == B.STUDENT_TOPIC + ".retry":
            m = max((g for g in mains[student] if g[2] <= t), key=lambda g: (g[2], B.order(g[0])), default=None)
            changed = m and [f for f, a, b in zip(("name", "age", "school", "subject"), new, m[3], strict=True) if a != b]
            out.append((r["partition"], r["offset"], student, t, *((m[0]["partition"], m[0]["offset"], m[2]) if m else (None,) * 3), changed))
    return out


def school_enrolment_by_day(base):
    records = sorted(B.students(base, None, ("id",)), key=B.order)
    out, now = [], {}
    for day in sorted({r["timestamp"].date() for r in records}):
        before = dict(now)
        for r in records:
            if r["timestamp"].date() == day:
                now[r["id"]] = r["school"] if "school" in r["doc"] else now.get(r["id"])
        for school in {*before.values(), *now.values()}:
            old, new = ({i for i, s in who.items() if s == school} for who in (before, now))
            if old or new:
                out.append((day, school, len(new), len(new - old), len(old - new)))
    return out


RULES = [student_activity_sessions, name_key_collisions, student_store_drift, boxoffice_hourly_takings, hourly_top_words,
         retry_topic_join, school_enrolment_by_day]


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.__name__)
def test_report_matches_its_rule(spark, rule, data):
    base = os.path.join(os.environ["TEST_DATA_DIR"], data)
    assert_same(getattr(reports, rule.__name__)(spark, base).collect(), rule(base))


def test_a_pause_of_exactly_the_limit_ends_a_session(spark):
    limit = timedelta(minutes=30) // timedelta(milliseconds=1)
    events = spark.createDataFrame([("a", t, None) for t in (5, limit + 4, 2 * limit + 4)], "id string, time long, subject string")
    assert_same(reports.sessions(events).collect(), [("a", 5, limit + 4, 2, 0), ("a", 2 * limit + 4, 2 * limit + 4, 1, 0)])


@pytest.mark.parametrize("module, name", [(students, "student_profile_history"), (reports, "school_enrolment_by_day"), (reports, "name_key_collisions")])
def test_versions_get_parsed_records(spark, monkeypatch, module, name):
    """``versions`` reads its changes several times, so they must not hold the JSON parse."""
    plans = []

    def seen(changes, key, fields):
        plans.append(changes._jdf.queryExecution().toString())
        return versions(changes, key, fields)
    monkeypatch.setattr(module, "versions", seen)
    getattr(module, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert len(plans) == 1 and "parse_json" not in plans[0]


@pytest.mark.parametrize("name", ["student_store_drift", "retry_topic_join"])
def test_reports_parse_records_once(spark, name):
    """The finished report reads parsed records, so no join or aggregate repeats the parse."""
    report = getattr(reports, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert "parse_json" not in report._jdf.queryExecution().toString()


def test_retries_with_copies_and_gaps(spark, scratch_dir):
    """Made-up records: copies of main and retried ones, equal times, a match some minutes back, no match, and no usable key."""
    retry, minute = reports.RETRY_TOPIC, timedelta(minutes=1) // timedelta(milliseconds=1)
    sent = [
        (R.STUDENT_TOPIC, 0, '{"id": "a", "name": "Ann", "age": 20, "time": 5}'), (R.STUDENT_TOPIC, 0, '{"id": "a", "name": "Ann", "age": 20, "time": 5}'),
        (R.STUDENT_TOPIC, 1, '{"id": "a", "name": null, "age": 21, "time": %d}' % (3 * minute)), (retry, 0, '{"id": "a", "name": "Ann", "time": %d}' % (2 * minute)),
        (retry, 0, '{"id": "a", "name": "Ann", "time": %d}' % (2 * minute)), (retry, 1, '{"id": "a", "age": 21, "time": %d}' % (3 * minute)),
        (retry, 2, '{"id": "a", "time": 4}'), (retry, 3, '{"id": "b", "time": 4}'), (retry, 4, '{"id": null, "time": 4}'), (retry, 5, '{"id": "a"}'), (retry, 6, None),
        (retry, 7, '{"id": "a", "time": -5}'), (R.STUDENT_TOPIC, 2, '{"id": "a", "name": "Al", "time": -%d}' % minute),
    ]
    rows = [(None, value and value.encode(), topic, 0, offset, datetime(2024, 3, 7, 0, 0, offset)) for topic, offset, value in sent]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(os.path.join(scratch_dir, "student_topic.parquet"))
    found = reports.retry_topic_join(spark, scratch_dir).collect()
    assert {(r["offset"], r["main_offset"]) for r in found} == {(0, 0), (1, 1), (2, 2), (3, None), (7, 2)}
    assert_same(found, retry_topic_join(scratch_dir))


def test_retries_and_main_records_are_shuffled_once(spark):
    report = reports.retry_topic_join(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final

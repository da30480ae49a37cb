"""Plain-Python statements of each query's rules, for comparison with the Spark plans.

Everything here runs row by row on the driver over small test tables; it is
deliberately naive so that it can be read against the stated rules.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

UTC = dt.timezone.utc
INT_RE = re.compile(r"^-?[0-9]+$")
STUDENT_TOPIC = "campus.student.events"
BOX_TOPIC = "dash.boxoffice.snapshots"


class Num:
    """A JSON number that remembers its text."""

    def __init__(self, text, is_int):
        self.text = text
        self.is_int = is_int


def _reject(_):
    raise ValueError("non-finite number")


def loads(text):
    return json.loads(text, parse_int=lambda s: Num(s, True), parse_float=lambda s: Num(s, False),
                      parse_constant=_reject)


def rows(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def text_of(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def distinct(recs, keys=("partition", "offset")):
    seen = {}
    for r in recs:
        seen.setdefault(tuple(r[k] for k in keys), r)
    return list(seen.values())


def topic_records(base, name, topic):
    return distinct([r for r in rows(base, name) if r["topic"] == topic])


def as_object(value_bytes):
    if value_bytes is None:
        return None
    try:
        doc = loads(bytes(value_bytes).decode("utf-8"))
    except Exception:
        return None
    return doc if isinstance(doc, dict) else None


MISSING = object()


def ftext(doc, k):
    v = doc.get(k, MISSING)
    if v is MISSING or v is None:
        return None
    if isinstance(v, Num):
        return v.text
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def fage(doc, blank):
    """(value, bad)"""
    v = doc.get("age", MISSING)
    if v is MISSING or v is None or v == "":
        return blank, False
    if isinstance(v, Num):
        n = int(Decimal(v.text))
        return (n if -2**31 <= n < 2**31 else None), False
    if isinstance(v, str) and INT_RE.fullmatch(v):
        n = int(v)
        return (n if -2**31 <= n < 2**31 else None), False
    return None, True


def ftime(doc):
    """(value, usable, blank)"""
    v = doc.get("time", MISSING)
    if v is MISSING or v is None:
        return None, False, True
    if isinstance(v, Num) and v.is_int:
        return int(v.text), True, False
    if isinstance(v, str) and INT_RE.fullmatch(v) and -2**63 <= int(v) < 2**63:
        return int(v), True, False
    return None, False, False


EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def ms(ts):
    return (ts - EPOCH) // dt.timedelta(milliseconds=1)


def fmt(ts, f="%Y-%m-%d %H:%M:%S"):
    return ts.astimezone(UTC).strftime(f)


def order(r):
    return (r["timestamp"], r["partition"], r["offset"])


def students(base, blank, need=()):
    out = []
    for r in topic_records(base, "student_topic", STUDENT_TOPIC):
        doc = as_object(r["value"])
        if doc is None:
            continue
        age, bad = fage(doc, blank)
        if bad:
            continue
        rec = dict(r, doc=doc, id=ftext(doc, "id"), name=ftext(doc, "name"), school=ftext(doc, "school"),
                   subject=ftext(doc, "subject"), age=age)
        if any(rec[k] is None for k in need):
            continue
        out.append(rec)
    return out


def last_by(recs, key):
    best = {}
    for r in recs:
        k = key(r)
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return best


# ---- queries ---------------------------------------------------------------

def students_to_text(base):
    return [(r["partition"], r["offset"], r["name"], r["age"], r["school"], r["subject"]) for r in students(base, None)]


def students_to_replace_table(base):
    target = {r["name"]: r for r in rows(base, "student_table")}
    for name, r in last_by(students(base, 0, ("name",)), lambda r: r["name"]).items():
        target[name] = dict(name=name, age=r["age"], school=r["school"], subject=r["subject"],
                            replace_into_time=fmt(r["timestamp"]))
    return [(t["name"], t["age"], t["school"], t["subject"], t["replace_into_time"]) for t in target.values()]


def students_to_document_index(base):
    target = {r["id"]: dict(r) for r in rows(base, "student_docs")}
    for i, r in last_by(students(base, None, ("id",)), lambda r: r["id"]).items():
        old = target.get(i, {"note": None})
        target[i] = dict(id=i, name=r["name"], age=r["age"], school=r["school"], subject=r["subject"],
                         date=fmt(r["timestamp"]), note=old.get("note"))
    cols = ["id", "name", "age", "school", "subject", "date", "note"]
    return [tuple(t[c] for c in cols) for t in target.values()]


def students_to_channel_hash(base):
    target = {(r["hash"], r["field"]): r["value"] for r in rows(base, "channel_hash")}
    for name, r in last_by(students(base, 0, ("name",)), lambda r: r["name"]).items():
        parts = ["null" if x is None else str(x) for x in (r["age"], r["school"], r["subject"])]
        target[("channel_code", name)] = "::".join(parts)
    return [(h, f, v) for (h, f), v in target.items()]


def boxoffice_to_collection(base):
    out = []
    for r in topic_records(base, "boxoffice_topic", BOX_TOPIC):
        doc = as_object(r["value"])
        if doc is None:
            continue
        out.append(tuple(ftext(doc, k) for k in ("splitTotalBox", "totalBoxInfo", "totalBox", "queryDate",
                                                 "splitTotalBoxInfo")))
    return out


def _put(base, cells_of):
    cells = {}
    for c in rows(base, "box_cells"):
        cells[(c["row_key"], c["family"], c["qualifier"], c["version"])] = bytes(c["value"])
    recs = sorted(topic_records(base, "boxoffice_topic", BOX_TOPIC), key=order)
    for r in recs:
        doc = as_object(r["value"])
        if doc is None:
            continue
        for key, val in cells_of(doc, ms(r["timestamp"])):
            cells[key] = val.encode("utf-8")
    return [k + (v,) for k, v in cells.items()]


def boxoffice_to_cells(base):
    def cells_of(doc, v):
        a, b = ftext(doc, "totalBoxUnitInfo"), ftext(doc, "splitTotalBox")
        if a is None or b is None:
            return []
        return [(("0001", "user", "totalBoxUnitInfo", v), a), (("0001", "user", "splitTotalBox", v), b)]
    return _put(base, cells_of)


def cell_bulk_put_by_date(base):
    def cells_of(doc, v):
        d = ftext(doc, "queryDate")
        if d is None:
            return []
        out = []
        for f in ("splitTotalBox", "totalBoxInfo", "totalBox", "splitTotalBoxInfo", "totalBoxUnitInfo"):
            t = ftext(doc, f)
            if t is not None:
                out.append(((d, "user", f, v), t))
        return out
    return _put(base, cells_of)


def _timed_students(base):
    out = []
    for r in topic_records(base, "student_topic", STUDENT_TOPIC):
        doc = as_object(r["value"])
        if doc is None:
            continue
        t, ok, _ = ftime(doc)
        if ok:
            out.append(dict(r, t=t, subject=ftext(doc, "subject")))
    return sorted(out, key=order)


def _with_watermark(recs):
    wm = None
    for r in recs:
        r["wm"] = wm
        wm = r["t"] if wm is None else max(wm, r["t"])
    return recs


def _starts(t, size, slide):
    last = t - (t % slide)
    return [s for s in range(last - size + slide, last + 1, slide) if s > t - size]


def event_time_sliding_counts(base, size=3000, slide=1000):
    counts = defaultdict(int)
    for r in _with_watermark(_timed_students(base)):
        for s in _starts(r["t"], size, slide):
            if r["wm"] is not None and s + size - 1 <= r["wm"]:
                continue
            counts[(s, s + size, str(r["t"]))] += 1
    return [k + (n,) for k, n in counts.items()]


def late_window_pairs(base, size=3000, slide=1000):
    out = []
    for r in _with_watermark(_timed_students(base)):
        for s in _starts(r["t"], size, slide):
            if r["wm"] is not None and s + size - 1 <= r["wm"]:
                out.append((r["partition"], r["offset"], r["t"], s, s + size, r["wm"]))
    return out


def late_record_summary(base):
    per = defaultdict(int)
    times = {}
    for p, o, t, *_ in late_window_pairs(base):
        per[(p, o)] += 1
        times[(p, o)] = t
    return [(p, o, times[(p, o)], n, n == 3) for (p, o), n in per.items()]


def subject_counts(base, size, slide):
    counts = defaultdict(int)
    for r in _timed_students(base):
        for s in _starts(r["t"], size, slide):
            counts[(s, s + size, r["subject"])] += 1
    return [k + (n,) for k, n in counts.items()]


def split_space(line):
    if line == "":
        return [""]
    toks = line.split(" ")
    while toks and toks[-1] == "":
        toks.pop()
    return toks


def _timed_lines(base):
    good, bad = [], []
    for r in sorted(rows(base, "timed_lines"), key=lambda r: r["line_no"]):
        toks = split_space(r["line"])
        if not toks or not INT_RE.fullmatch(toks[0]) or not (-2**63 <= int(toks[0]) < 2**63):
            bad.append((r["line_no"], "bad_time", r["line"]))
        elif len(toks) < 2:
            bad.append((r["line_no"], "missing_word", r["line"]))
        else:
            good.append(dict(line_no=r["line_no"], t=int(toks[0]), word=toks[1]))
    return good, bad


def timed_word_sliding_counts(base, size=2000, slide=1000):
    good, _ = _timed_lines(base)
    counts = defaultdict(int)
    for r in _with_watermark(good):
        for s in _starts(r["t"], size, slide):
            if r["wm"] is not None and s + size - 1 <= r["wm"]:
                continue
            counts[(s, s + size, r["word"])] += 1
    return [k + (n,) for k, n in counts.items()]


def timed_word_late_pairs(base, size=2000, slide=1000):
    good, _ = _timed_lines(base)
    out = []
    for r in _with_watermark(good):
        for s in _starts(r["t"], size, slide):
            if r["wm"] is not None and s + size - 1 <= r["wm"]:
                out.append((r["line_no"], r["t"], s, s + size, r["wm"]))
    return out


def timed_line_quarantine(base):
    return _timed_lines(base)[1]


def arrival_word_counts_by_line(base, size=2000, slide=1000):
    counts = defaultdict(int)
    for r in rows(base, "text_lines"):
        t = ms(r["arrived_at"])
        for w in split_space(r["line"]):
            for s in _starts(t, size, slide):
                counts[(s, s + size, w)] += 1
    return [k + (n,) for k, n in counts.items()]


def arrival_word_counts_by_space(base, size=2000, slide=1000):
    lines = sorted(rows(base, "text_lines"), key=lambda r: r["line_no"])
    text, owner = [], []
    for i, r in enumerate(lines):
        chunk = r["line"] + "\n"
        text.append(chunk)
        owner.extend([i] * len(chunk))
    text = "".join(text)
    counts = defaultdict(int)
    start = 0
    pieces = []
    while True:
        j = text.find(" ", start)
        if j < 0:
            if start < len(text):
                pieces.append((text[start:], owner[len(text) - 1]))
            break
        word = text[start:j]
        pieces.append((word, owner[j - 1] if word else owner[j]))
        start = j + 1
    for w, li in pieces:
        t = ms(lines[li]["arrived_at"])
        for s in _starts(t, size, slide):
            counts[(s, s + size, w)] += 1
    return [k + (n,) for k, n in counts.items()]


def words(line):
    return [w for w in re.split(r"[^A-Za-z0-9_]+", line.lower()) if w]


def tokenize_words(base):
    return [(r["line_no"], i + 1, w) for r in rows(base, "text_lines") for i, w in enumerate(words(r["line"]))]


def word_totals(base):
    c = defaultdict(int)
    for r in rows(base, "text_lines"):
        for w in words(r["line"]):
            c[w] += 1
    return list(c.items())


def _typed(base):
    out = []
    for r in students(base, 0):
        t, ok, blank = ftime(r["doc"])
        if not ok and not blank:
            continue
        out.append(dict(r, time=t if ok else 0))
    return out


def route_and_merge_students(base):
    out = []
    for r in _typed(base):
        branch = "xiaoxuesheng" if r["name"] == "LiMing" else "daxuesheng"
        out.append((r["partition"], r["offset"], branch, r["id"], r["name"], r["age"], r["school"], r["subject"],
                    r["time"]))
    return out


def stream_comap(base):
    return [(r["partition"], r["offset"], r["name"]) for r in _typed(base)]


def latest_student_state(base):
    recs = []
    for r in students(base, None, ("id",)):
        t, ok, _ = ftime(r["doc"])
        recs.append(dict(r, time=t if ok else None))
    best = last_by(recs, lambda r: r["id"])
    return [(i, r["name"], r["age"], r["school"], r["subject"], r["time"], r["partition"], r["offset"])
            for i, r in best.items()]


def bad_record_quarantine(base):
    out = []
    for r in topic_records(base, "student_topic", STUDENT_TOPIC):
        v = r["value"]
        reason = None
        if v is None:
            reason = "null_value"
        else:
            doc = as_object(v)
            if doc is None:
                reason = "not_json_object"
            elif doc.get("id") is None:
                reason = "missing_id"
            elif fage(doc, None)[1]:
                reason = "bad_age"
            elif not ftime(doc)[1]:
                reason = "bad_time"
        if reason:
            out.append((r["partition"], r["offset"], reason, text_of(v)))
    return out


def jdbc_insert_students(base):
    return [(r["name"], r["age"], r["school"], r["subject"]) for r in students(base, 0)]


def update_by_key(base):
    best = last_by(students(base, 0, ("name",)), lambda r: r["name"])
    out = []
    for t in rows(base, "student_table"):
        r = best.get(t["name"])
        if r is not None:
            t = dict(t, age=r["age"], school=r["school"], subject=r["subject"])
        out.append((t["name"], t["age"], t["school"], t["subject"], t["replace_into_time"]))
    return out


def document_partial_upsert(base):
    target = {r["id"]: dict(r) for r in rows(base, "student_docs")}
    recs = sorted(students(base, None, ("id",)), key=order)
    for r in recs:
        doc = r["doc"]
        cur = target.setdefault(r["id"], dict(id=r["id"], name=None, age=None, school=None, subject=None,
                                              date=None, note=None))
        for f in ("name", "age", "school", "subject"):
            if f in doc:
                cur[f] = r[f]
    cols = ["id", "name", "age", "school", "subject", "date", "note"]
    return [tuple(t[c] for c in cols) for t in target.values()]


def boxoffice_latest_per_date(base):
    recs = []
    for r in topic_records(base, "boxoffice_topic", BOX_TOPIC):
        doc = as_object(r["value"])
        if doc is None or ftext(doc, "queryDate") is None:
            continue
        recs.append(dict(r, doc=doc, d=ftext(doc, "queryDate")))
    best = last_by(recs, lambda r: r["d"])
    return [(d, *[ftext(r["doc"], f) for f in ("totalBox", "splitTotalBox", "totalBoxInfo", "splitTotalBoxInfo",
                                                "totalBoxUnitInfo")], r["partition"], r["offset"])
            for d, r in best.items()]


def boxoffice_quarantine(base):
    out = []
    for r in topic_records(base, "boxoffice_topic", BOX_TOPIC):
        if r["value"] is None:
            out.append((r["partition"], r["offset"], "null_value", None))
        elif as_object(r["value"]) is None:
            out.append((r["partition"], r["offset"], "not_json_object", text_of(r["value"])))
    return out


def _visible(base):
    dels = rows(base, "cell_deletes")
    out = {}
    for c in rows(base, "box_cells"):
        if any(d["row_key"] == c["row_key"] and d["family"] == c["family"] and d["version"] >= c["version"]
               for d in dels):
            continue
        out[(c["row_key"], c["family"], c["qualifier"], c["version"])] = bytes(c["value"])
    return out


def family_delete(base):
    return [k + (v,) for k, v in _visible(base).items()]


def _current(base):
    cur = {}
    for (rk, f, q, v), val in _visible(base).items():
        if (rk, f, q) not in cur or v > cur[(rk, f, q)][0]:
            cur[(rk, f, q)] = (v, val)
    return cur


def cells_current_state(base):
    return [k + v for k, v in _current(base).items()]


def cell_lookup(base):
    cur = _current(base)
    out = []
    for g in rows(base, "cell_gets"):
        if g["qualifier"] is None:
            continue
        hit = cur.get((g["row_key"], g["family"], g["qualifier"]))
        out.append((g["request_id"], hit[0] if hit else None, text_of(hit[1]) if hit else None))
    return out


def family_lookup(base):
    cur = _current(base)
    out = []
    for g in rows(base, "cell_gets"):
        if g["qualifier"] is not None:
            continue
        for (rk, f, q), (v, val) in cur.items():
            if rk == g["row_key"] and f == g["family"]:
                out.append((g["request_id"], q, v, text_of(val)))
    return out


def family_versions(base, n=5):
    vis = _visible(base)
    per = defaultdict(list)
    for (rk, f, q, v), val in vis.items():
        per[(rk, f, q)].append((v, val))
    out = []
    for g in rows(base, "cell_gets"):
        if g["qualifier"] is not None:
            continue
        for (rk, f, q), vs in per.items():
            if rk == g["row_key"] and f == g["family"]:
                for v, val in sorted(vs, reverse=True)[:n]:
                    out.append((g["request_id"], q, v, text_of(val)))
    return out


def _both(base):
    return rows(base, "student_topic") + rows(base, "boxoffice_topic")


def partition_offset_summary(base):
    per = defaultdict(list)
    for r in _both(base):
        per[(r["topic"], r["partition"])].append(r)
    out = []
    for (t, p), rs in per.items():
        offs = {r["offset"] for r in rs}
        out.append((t, p, len(offs), min(offs), max(offs), max(offs) - min(offs) + 1 - len(offs), len(rs) - len(offs),
                    min(r["timestamp"] for r in rs), max(r["timestamp"] for r in rs)))
    return out


def redelivered_records(base):
    c = defaultdict(int)
    for r in _both(base):
        c[(r["topic"], r["partition"], r["offset"])] += 1
    return [k + (n,) for k, n in c.items() if n > 1]


def producer_retry_duplicates(base):
    recs = distinct([r for r in _both(base) if r["value"] is not None], ("topic", "partition", "offset"))
    first = {}
    for r in recs:
        k = (r["topic"], r["partition"], None if r["key"] is None else bytes(r["key"]), bytes(r["value"]))
        first[k] = min(first.get(k, r["offset"]), r["offset"])
    out = []
    for r in recs:
        k = (r["topic"], r["partition"], None if r["key"] is None else bytes(r["key"]), bytes(r["value"]))
        if r["offset"] > first[k]:
            out.append((r["topic"], r["partition"], r["offset"], first[k]))
    return out


def _current_commit(base):
    cur = {}
    for c in rows(base, "offset_commits"):
        k = (c["group_id"], c["topic"], c["partition"])
        if k not in cur or (c["committed_at"], c["committed_offset"]) > cur[k]:
            cur[k] = (c["committed_at"], c["committed_offset"])
    return {k: v[1] for k, v in cur.items()}


def consumer_group_lag(base):
    ends = defaultdict(lambda: -1)
    for r in _both(base):
        ends[(r["topic"], r["partition"])] = max(ends[(r["topic"], r["partition"])], r["offset"])
    out = []
    for (g, t, p), off in _current_commit(base).items():
        end = ends[(t, p)] + 1
        out.append((g, t, p, off, end, None if off == -1 else end - off))
    return out


def _values_from(base, starts):
    out = []
    for r in topic_records(base, "student_topic", STUDENT_TOPIC):
        s = starts.get(r["partition"])
        if s is not None and r["offset"] >= s:
            out.append((r["partition"], r["offset"], text_of(r["value"])))
    return out


def topic_from_group_offsets(base, group="students-loader"):
    starts = {p: o for (g, t, p), o in _current_commit(base).items() if g == group and t == STUDENT_TOPIC and o != -1}
    return _values_from(base, starts)


def topic_from_offsets(base, group="students-loader"):
    starts = {p: o for (g, t, p), o in _current_commit(base).items() if g == group and t == STUDENT_TOPIC and o != -1}
    starts.update({0: 1000, 1: 0, 5: 50})
    return _values_from(base, starts)


def topic_from_timestamp(base, at=dt.datetime(2024, 3, 7, tzinfo=UTC)):
    starts = {}
    for r in topic_records(base, "student_topic", STUDENT_TOPIC):
        if r["timestamp"] >= at:
            starts[r["partition"]] = min(starts.get(r["partition"], r["offset"]), r["offset"])
    return _values_from(base, starts)


def topic_scan_values(base):
    return [(r["partition"], r["offset"], text_of(r["value"])) for r in topic_records(base, "student_topic", STUDENT_TOPIC)]


def topic_metadata_records(base):
    return [(text_of(r["key"]), text_of(r["value"]), r["topic"], r["partition"], r["offset"])
            for r in distinct(rows(base, "boxoffice_topic"), ("topic", "partition", "offset"))]


def topic_raw_landing(base):
    return [(None if r["key"] is None else bytes(r["key"]), None if r["value"] is None else bytes(r["value"]),
             r["topic"], r["partition"], r["offset"], r["timestamp"], fmt(r["timestamp"], "%Y-%m-%d"))
            for r in distinct(_both(base), ("topic", "partition", "offset"))]


def jdbc_student_query(base, subject="bigdata"):
    return [(r["name"], r["age"], r["school"], r["subject"]) for r in rows(base, "student_table")
            if r["subject"] == subject]


def publish_student_json(base):
    out = []
    for r in rows(base, "student_table"):
        body = {k: r[k] for k in ("name", "age", "school", "subject") if r[k] is not None}
        try:
            t = dt.datetime.strptime(r["replace_into_time"], "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
            body["time"] = int(t.timestamp() * 1000)
        except (TypeError, ValueError):
            pass
        out.append(("campus.student.events", None, body))
    return out


def quarantine_reason_counts(base):
    hour = 3600 * 1000
    c = defaultdict(int)
    rec_ts = {(r["partition"], r["offset"]): r["timestamp"]
              for r in topic_records(base, "student_topic", STUDENT_TOPIC)}
    for p, o, reason, _ in bad_record_quarantine(base):
        t = ms(rec_ts[(p, o)])
        c[(t - t % hour, reason)] += 1
    return [k + (n,) for k, n in c.items()]


def event_lag_stats(base):
    """Per broker hour: (records, min lag, max lag, records over a minute, sorted lags)."""
    hour = 3600 * 1000
    per = defaultdict(list)
    for r in _timed_students(base):
        b = ms(r["timestamp"])
        per[b - b % hour].append(b - r["t"])
    return {h: (len(v), min(v), max(v), sum(1 for x in v if x > 60_000), sorted(v)) for h, v in per.items()}


def dropped_late_records(base):
    out = []
    for r in _with_watermark(_timed_students(base)):
        last = r["t"] - r["t"] % 1000
        if r["wm"] is not None and last + 3000 - 1 <= r["wm"]:
            out.append((r["partition"], r["offset"], r["t"], r["wm"], r["wm"] - r["t"]))
    return out


def topic_ingest_rate(base):
    minute = 60 * 1000
    rows_, recs = defaultdict(int), defaultdict(set)
    for r in _both(base):
        m = ms(r["timestamp"])
        k = (r["topic"], m - m % minute)
        rows_[k] += 1
        recs[k].add((r["partition"], r["offset"]))
    return [k + (rows_[k], len(recs[k])) for k in rows_]


def sliding_subject_counts(base):
    return subject_counts(base, 3 * 3600 * 1000, 3600 * 1000)


def hourly_subject_counts(base):
    return subject_counts(base, 3600 * 1000, 3600 * 1000)


def student_table_catch_up(base, group="students-loader"):
    starts = {p: o for (g, t, p), o in _current_commit(base).items() if g == group and t == STUDENT_TOPIC and o != -1}
    target = {r["name"]: r for r in rows(base, "student_table")}
    read = [r for r in students(base, 0, ("name",)) if r["offset"] >= starts.get(r["partition"], 2**63)]
    for name, r in last_by(read, lambda r: r["name"]).items():
        target[name] = dict(r, replace_into_time=fmt(r["timestamp"]))
    return [(n, t["age"], t["school"], t["subject"], t["replace_into_time"]) for n, t in target.items()]


def student_profile_history(base):
    out = {}
    for r in sorted(students(base, None, ("id",)), key=order):
        own = out.setdefault(r["id"], [])
        old = own[-1][0] if own else (None, None, None)
        new = tuple(r[f] if f in r["doc"] else v for f, v in zip(("name", "age", "school"), old, strict=True))
        if not own or new != old:
            own.append((new, r["timestamp"]))
    return [(i, n, *new, at, own[n][1] if n < len(own) else None) for i, own in out.items() for n, (new, at) in enumerate(own, 1)]


def boxoffice_rows_rebuild(base):
    dated = [dict(r, doc=as_object(r["value"])) for r in topic_records(base, "boxoffice_topic", BOX_TOPIC)]
    newest = last_by([r for r in dated if r["doc"] is not None and ftext(r["doc"], "queryDate") is not None],
                     lambda r: ftext(r["doc"], "queryDate"))
    cells = {(c["row_key"], c["family"], c["qualifier"], c["version"]): bytes(c["value"]) for c in rows(base, "box_cells")}
    cells = {k: v for k, v in cells.items() if k[1] != "user" or k[0] not in newest or k[3] > ms(newest[k[0]]["timestamp"])}
    for day, r in newest.items():
        for f in ("splitTotalBox", "totalBoxInfo", "totalBox", "splitTotalBoxInfo", "totalBoxUnitInfo"):
            if ftext(r["doc"], f) is not None:
                cells[day, "user", f, ms(r["timestamp"])] = ftext(r["doc"], f).encode()
    return [k + (v,) for k, v in cells.items()]


def boxoffice_cells_current(base):
    reach = defaultdict(lambda: -2**63)
    for d in rows(base, "cell_deletes"):
        reach[d["row_key"], d["family"]] = max(reach[d["row_key"], d["family"]], d["version"])
    best = {}
    for row, family, field, version, value in cell_bulk_put_by_date(base):
        if family == "user" and re.fullmatch(r"[0-9]{8}|[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}", row) and version > reach[row, family]:
            best[row, field] = max(best.get((row, field), (-2**63, b"")), (version, value))
    return [(*k, v, text_of(value)) for k, (v, value) in best.items()]

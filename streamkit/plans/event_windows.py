"""Event-time windows over the student topic and the timed word feed.

Counts keep only (record, window) pairs a zero-delay watermark accepts, so
the batch result is exactly what an uninterrupted stream would emit, with
every window emitted at the end of input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.text import split_space
from streamkit.functions.time import window_starts
from streamkit.operators import records as R
from streamkit.operators.windows import dropped_records, late_flag, prior_max, sliding_counts
from streamkit.sources.tables import read_envelope, read_feed

SECOND = 1000
HOUR = 3600 * 1000
ARRIVAL = ["_arrival_us", "partition", "offset"]


def timed_records(spark: SparkSession, base_dir: str, *texts: str) -> DataFrame:
    """Student records with a usable event time and the named text fields (copies not yet removed)."""
    env = read_envelope(spark, base_dir, "student_topic")
    s = R.with_event_time(R.decode_value(R.of_topic(env, R.STUDENT_TOPIC)), *texts)
    return s.where(F.col("is_object") & F.col("time_ok"))


def timed_in_order(ranged: DataFrame) -> DataFrame:
    """Narrow steps over arrival-ordered envelopes: parse, keep records with a usable time."""
    s = R.with_event_time(R.decode_value(ranged))
    return s.where(F.col("is_object") & F.col("time_ok")).select(*ARRIVAL, "time")


def watermarked_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per timed record with ``watermark_ms`` over arrival order (copies dropped in the scan).

    Envelopes are range-partitioned on arrival order before parsing, so the
    range sampling pass does not parse JSON.
    """
    env = R.of_topic(read_envelope(spark, base_dir, "student_topic", spread_rows=False), R.STUDENT_TOPIC)
    raw = env.select(F.unix_micros("timestamp").alias("_arrival_us"), "partition", "offset", "value")
    return prior_max(raw, ARRIVAL, "time", out="watermark_ms", drop_repeats=True, prepare=timed_in_order)


def event_time_sliding_counts(spark: SparkSession, base_dir: str, size_ms: int = 3 * SECOND,
                              slide_ms: int = SECOND) -> DataFrame:
    """Count records per event-time value in sliding windows, dropping late pairs."""
    w = watermarked_records(spark, base_dir).withColumn("key", F.col("time").cast("string"))
    kept = ~late_flag(F.col("watermark_ms"), F.col("window_end_ms"))
    return sliding_counts(w.select("key", "time", "watermark_ms"), F.col("time"), ["key"], size_ms, slide_ms, kept) \
        .select("window_start_ms", "window_end_ms", "key", "n")


def _late_pairs(df: DataFrame, time_col: str, size_ms: int, slide_ms: int, ident) -> DataFrame:
    pairs = df.select(*ident, F.col(time_col).alias("event_time_ms"), "watermark_ms",
                      F.explode(window_starts(F.col(time_col), size_ms, slide_ms)).alias("window_start_ms"))
    pairs = pairs.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    return pairs.where(late_flag(F.col("watermark_ms"), F.col("window_end_ms"))).select(
        *ident, "event_time_ms", "window_start_ms", "window_end_ms", "watermark_ms"
    )


def late_window_pairs(spark: SparkSession, base_dir: str, size_ms: int = 3 * SECOND,
                      slide_ms: int = SECOND) -> DataFrame:
    """Every (record, window) pair the zero-delay watermark leaves out."""
    w = watermarked_records(spark, base_dir)
    return _late_pairs(w, "time", size_ms, slide_ms, ["partition", "offset"])


def late_record_summary(spark: SparkSession, base_dir: str, size_ms: int = 3 * SECOND,
                        slide_ms: int = SECOND) -> DataFrame:
    """Per late record: how many of its windows exclude it, and whether all do."""
    w = watermarked_records(spark, base_dir)
    starts = window_starts(F.col("time"), size_ms, slide_ms)
    late = F.filter(starts, lambda s: late_flag(F.col("watermark_ms"), s + F.lit(size_ms)))
    out = w.select(
        "partition", "offset", F.col("time").alias("event_time_ms"),
        F.size(late).cast("int").alias("late_windows"), F.size(starts).alias("_windows"),
    ).where(F.col("late_windows") > 0)
    return out.select("partition", "offset", "event_time_ms", "late_windows",
                      (F.col("late_windows") == F.col("_windows")).alias("dropped"))


def subject_counts(spark: SparkSession, base_dir: str, size_ms: int, slide_ms: int) -> DataFrame:
    """Count distinct timed records per subject in windows; nothing is late."""
    s = R.one_per_record(timed_records(spark, base_dir, "subject"), ["subject", "time"])
    return sliding_counts(s.select("subject", "time"), F.col("time"), ["subject"], size_ms, slide_ms)\
        .select("window_start_ms", "window_end_ms", "subject", "n")


def sliding_subject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per subject in 3-hour windows sliding by 1 hour, over the whole topic."""
    return subject_counts(spark, base_dir, 3 * HOUR, HOUR)


def hourly_subject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per subject in hourly tumbling windows."""
    return subject_counts(spark, base_dir, HOUR, HOUR)


# ---- timed word feed: "<epoch ms> <word>" lines -----------------------------

PLAIN_INTEGER = r"^-?[0-9]+\z"


def parsed_timed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed lines split on spaces with ``t`` (stamp), ``word`` and a ``reason`` for bad lines."""
    return timed_line_fields(read_feed(spark, base_dir, "timed_lines"))


def timed_line_fields(lines: DataFrame) -> DataFrame:
    """Split each line on spaces: ``t`` (the stamp), ``word`` and a ``reason`` when the line is bad."""
    tokens = split_space(F.col("line"))
    first = F.get(tokens, 0)
    stamp = F.when(first.rlike(PLAIN_INTEGER), first.try_cast("bigint"))
    reason = (
        F.when(stamp.isNull(), F.lit("bad_time"))
        .when(F.size(tokens) < 2, F.lit("missing_word"))
    )
    return lines.select("line_no", "arrived_at", "line", stamp.alias("t"), F.get(tokens, 1).alias("word"),
                        reason.alias("reason"))


def _good_lines(ranged: DataFrame) -> DataFrame:
    return timed_line_fields(ranged).where(F.col("reason").isNull()).select("line_no", "t", "word")


def _watermarked_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_feed(spark, base_dir, "timed_lines", spread_rows=False)
    return prior_max(raw, ["line_no"], "t", out="watermark_ms", prepare=_good_lines)


def timed_word_sliding_counts(spark: SparkSession, base_dir: str, size_ms: int = 2 * SECOND,
                              slide_ms: int = SECOND) -> DataFrame:
    """Count words in event-time windows of their stamps, dropping late pairs."""
    w = _watermarked_lines(spark, base_dir)
    kept = ~late_flag(F.col("watermark_ms"), F.col("window_end_ms"))
    return sliding_counts(w, F.col("t"), ["word"], size_ms, slide_ms, kept)\
        .select("window_start_ms", "window_end_ms", "word", "n")


def timed_word_late_pairs(spark: SparkSession, base_dir: str, size_ms: int = 2 * SECOND,
                          slide_ms: int = SECOND) -> DataFrame:
    """Every (line, window) pair of the timed word feed the watermark leaves out."""
    w = _watermarked_lines(spark, base_dir)
    return _late_pairs(w, "t", size_ms, slide_ms, ["line_no"])


def timed_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that are not an epoch-ms stamp followed by a word, with the reason."""
    p = parsed_timed_lines(spark, base_dir)
    return p.where(F.col("reason").isNotNull()).select("line_no", "reason", "line")


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

# Student records with a usable event time: a JSON object whose time is a
# JSON integer or an integer numeral string.
_TIMED_RECORDS_SQL = """
WITH recs AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode("value") AS v
  FROM student_topic WHERE topic = 'campus.student.events' AND "value" IS NOT NULL
),
objects AS (SELECT * FROM recs WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
timed AS (
  SELECT "partition", "offset", "timestamp", json_extract_string(v, '$.subject') AS subject,
         CASE WHEN json_type(v, '$.time') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.time') AS BIGINT)
              WHEN json_type(v, '$.time') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.time'), '-?[0-9]+')
              THEN try_cast(json_extract_string(v, '$.time') AS BIGINT) END AS t
  FROM objects
),
good AS (SELECT * FROM timed WHERE t IS NOT NULL)"""

_WATERMARKED_SQL = _TIMED_RECORDS_SQL + """,
marked AS (
  SELECT *, max(t) OVER (ORDER BY "timestamp", "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM good
),
pairs AS (
  SELECT *, t - (((t % 1000) + 1000) % 1000) - k * 1000 AS s
  FROM marked, (SELECT unnest([0, 1, 2]) AS k)
)"""

EVENT_TIME_SLIDING_COUNTS_SQL = _WATERMARKED_SQL + """
SELECT s AS window_start_ms, s + 3000 AS window_end_ms, CAST(t AS VARCHAR) AS "key", count(*) AS n
FROM pairs WHERE wm IS NULL OR s + 3000 - 1 > wm GROUP BY s, t
"""

LATE_WINDOW_PAIRS_SQL = _WATERMARKED_SQL + """
SELECT "partition", "offset", t AS event_time_ms, s AS window_start_ms, s + 3000 AS window_end_ms, wm AS watermark_ms
FROM pairs WHERE s + 3000 - 1 <= wm
"""

LATE_RECORD_SUMMARY_SQL = _WATERMARKED_SQL + """
SELECT "partition", "offset", t AS event_time_ms, CAST(count(*) AS INTEGER) AS late_windows,
       count(*) = 3 AS dropped
FROM pairs WHERE s + 3000 - 1 <= wm GROUP BY "partition", "offset", t
"""

SLIDING_SUBJECT_COUNTS_SQL = _TIMED_RECORDS_SQL + """,
pairs AS (SELECT subject, t - (((t % 3600000) + 3600000) % 3600000) - k * 3600000 AS s
          FROM good, (SELECT unnest([0, 1, 2]) AS k))
SELECT s AS window_start_ms, s + 3 * 3600000 AS window_end_ms, subject, count(*) AS n FROM pairs GROUP BY s, subject
"""

HOURLY_SUBJECT_COUNTS_SQL = _TIMED_RECORDS_SQL + """
SELECT t - (((t % 3600000) + 3600000) % 3600000) AS window_start_ms,
       t - (((t % 3600000) + 3600000) % 3600000) + 3600000 AS window_end_ms, subject, count(*) AS n
FROM good GROUP BY 1, 2, subject
"""

_TIMED_LINES_SQL = """
WITH tok AS (
  SELECT line_no, line, CASE WHEN line = '' THEN ['']
                             WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                             ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS tk
  FROM timed_lines
),
checked AS (
  SELECT line_no, line, tk,
         CASE WHEN len(tk) = 0 OR NOT regexp_full_match(tk[1], '-?[0-9]+') OR try_cast(tk[1] AS BIGINT) IS NULL
              THEN 'bad_time'
              WHEN len(tk) < 2 THEN 'missing_word' END AS reason
  FROM tok
),
good AS (SELECT line_no, CAST(tk[1] AS BIGINT) AS t, tk[2] AS word FROM checked WHERE reason IS NULL),
marked AS (SELECT *, max(t) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
           FROM good),
pairs AS (SELECT *, t - (((t % 1000) + 1000) % 1000) - k * 1000 AS s FROM marked, (SELECT unnest([0, 1]) AS k))"""

TIMED_LINE_QUARANTINE_SQL = _TIMED_LINES_SQL + """
SELECT line_no, reason, line FROM checked WHERE reason IS NOT NULL
"""

TIMED_WORD_SLIDING_COUNTS_SQL = _TIMED_LINES_SQL + """
SELECT s AS window_start_ms, s + 2000 AS window_end_ms, word, count(*) AS n
FROM pairs WHERE wm IS NULL OR s + 2000 - 1 > wm GROUP BY s, word
"""

TIMED_WORD_LATE_PAIRS_SQL = _TIMED_LINES_SQL + """
SELECT line_no, t AS event_time_ms, s AS window_start_ms, s + 2000 AS window_end_ms, wm AS watermark_ms
FROM pairs WHERE s + 2000 - 1 <= wm
"""


def dropped_late_records(spark: SparkSession, base_dir: str, size_ms: int = 3 * SECOND,
                         slide_ms: int = SECOND) -> DataFrame:
    """The side table of student records a zero-delay watermark drops from every window."""
    return dropped_records(watermarked_records(spark, base_dir), ["partition", "offset"], size_ms, slide_ms)


DROPPED_LATE_RECORDS_SQL = _WATERMARKED_SQL + """
SELECT "partition", "offset", t AS event_time_ms, wm AS watermark_ms, wm - t AS lateness_ms
FROM marked WHERE t - (((t % 1000) + 1000) % 1000) + 3000 - 1 <= wm
"""

# Batches are the hours of broker time; a batch is judged by the largest time up to the last but one before it.
HOURLY_BATCH_COUNTS_SQL = _TIMED_RECORDS_SQL + """,
hours AS (SELECT DISTINCT date_trunc('hour', "timestamp") AS h FROM student_topic
          WHERE topic = 'campus.student.events'),
batches AS (SELECT h, row_number() OVER (ORDER BY h) AS i FROM hours),
events AS (SELECT i, t FROM good JOIN batches ON date_trunc('hour', "timestamp") = h
           WHERE t BETWEEN 0 AND 253402300799999),
tops AS (SELECT i, max(t) AS top FROM batches LEFT JOIN events USING (i) GROUP BY i),
passed AS (SELECT i, max(top) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS wm FROM tops),
pairs AS (SELECT i, t, t - t % 1000 - k * 1000 AS s FROM events, (SELECT unnest([0, 1, 2]) AS k))
SELECT s AS window_start_ms, s + 3000 AS window_end_ms, CAST(t AS VARCHAR) AS "key", count(*) AS n
FROM pairs JOIN passed USING (i)
WHERE (wm IS NULL OR s + 3000 > wm) AND s + 3000 <= (SELECT max(t) FROM events) GROUP BY s, t
"""

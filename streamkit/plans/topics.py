"""Topic reads, start positions and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators import records as R
from streamkit.operators import topic_audit as A
from streamkit.sources import topic as T
from streamkit.sources.tables import read_envelope, read_table
from streamkit.functions.time import utc_text

LOADER_GROUP = "students-loader"
START_TIME = "2024-03-07 00:00:00+00:00"
START_OFFSETS = {0: 1000, 1: 0, 5: 50}


def _both_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_envelope(spark, base_dir, "student_topic").unionByName(read_envelope(spark, base_dir, "boxoffice_topic"))


def topic_scan_values(spark: SparkSession, base_dir: str, topic: str = R.STUDENT_TOPIC) -> DataFrame:
    """Each record's value as text, from the earliest offset."""
    return T.values(read_envelope(spark, base_dir, "student_topic"), topic)


def topic_json_key_value(spark: SparkSession, base_dir: str, topic: str = R.STUDENT_TOPIC) -> DataFrame:
    """Key and value as parsed JSON trees."""
    return T.json_key_value(read_envelope(spark, base_dir, "student_topic"), topic)


def topic_metadata_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key and value text with topic, partition and offset."""
    return T.metadata_records(read_envelope(spark, base_dir, "boxoffice_topic"))


def topic_from_group_offsets(spark: SparkSession, base_dir: str, group: str = LOADER_GROUP,
                             topic: str = R.STUDENT_TOPIC) -> DataFrame:
    """Records from the group's committed positions on."""
    return T.from_group_offsets(read_envelope(spark, base_dir, "student_topic"),
                                read_table(spark, base_dir, "offset_commits"), group, topic)


def topic_from_timestamp(spark: SparkSession, base_dir: str, at: str = START_TIME,
                         topic: str = R.STUDENT_TOPIC) -> DataFrame:
    """Records from each partition's first record at or after ``at``."""
    return T.from_timestamp(read_envelope(spark, base_dir, "student_topic"), topic, at)


def topic_from_offsets(spark: SparkSession, base_dir: str, offsets=None, group: str = LOADER_GROUP,
                       topic: str = R.STUDENT_TOPIC) -> DataFrame:
    """Listed partitions from given offsets, the rest from the group's commits."""
    return T.from_offsets(spark, read_envelope(spark, base_dir, "student_topic"),
                          read_table(spark, base_dir, "offset_commits"), topic,
                          START_OFFSETS if offsets is None else offsets, group)


def topic_from_latest(spark: SparkSession, base_dir: str, started_at: str = START_TIME,
                      topic: str = R.STUDENT_TOPIC) -> DataFrame:
    """Records appended after a job that started at ``started_at``."""
    return T.from_latest(read_envelope(spark, base_dir, "student_topic"), topic, started_at)


def partition_offset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, offsets, gaps, copies and broker time span."""
    return A.partition_summary(_both_topics(spark, base_dir))


def redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records delivered more than once at one partition and offset."""
    return A.redelivered(_both_topics(spark, base_dir))


def producer_retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records sent again by a retrying producer, with the first offset of each."""
    return A.retry_duplicates(_both_topics(spark, base_dir))


def consumer_group_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag of every group's current commit behind its partition's end."""
    return A.group_lag(read_table(spark, base_dir, "offset_commits"), _both_topics(spark, base_dir))


def raw_landing_rows(envelope: DataFrame) -> DataFrame:
    """Envelopes as landed: copies once, plus the UTC broker date ``dt``."""
    return envelope.select("key", "value", "topic", "partition", "offset", "timestamp",
                           utc_text(F.col("timestamp"), "yyyy-MM-dd").alias("dt")).distinct()


def topic_raw_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw envelopes of both topics as the landing folder holds them."""
    return raw_landing_rows(_both_topics(spark, base_dir))


def publish_student_json(spark: SparkSession, base_dir: str, topic: str = R.STUDENT_TOPIC) -> DataFrame:
    """Keyless JSON messages, one per student table row, as written to the topic."""
    from streamkit.streaming.publish import student_messages

    return student_messages(read_table(spark, base_dir, "student_table"), topic)


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

_BOTH_TOPICS_SQL = """
WITH env AS (
  SELECT "key", "value", topic, "partition", "offset", "timestamp" FROM student_topic
  UNION ALL
  SELECT "key", "value", topic, "partition", "offset", "timestamp" FROM boxoffice_topic
)"""

PARTITION_OFFSET_SUMMARY_SQL = _BOTH_TOPICS_SQL + """
SELECT topic, "partition",
       count(DISTINCT "offset") AS records,
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies,
       min("timestamp") AS first_ts,
       max("timestamp") AS last_ts
FROM env GROUP BY topic, "partition"
"""

REDELIVERED_RECORDS_SQL = _BOTH_TOPICS_SQL + """
SELECT topic, "partition", "offset", count(*) AS copies
FROM env GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

PRODUCER_RETRY_DUPLICATES_SQL = _BOTH_TOPICS_SQL + """,
recs AS (SELECT DISTINCT topic, "partition", "offset", "key", "value" FROM env WHERE "value" IS NOT NULL),
grouped AS (
  SELECT topic, "partition", "offset",
         min("offset") OVER (PARTITION BY topic, "partition", "key", "value") AS first_offset
  FROM recs
)
SELECT topic, "partition", "offset", first_offset FROM grouped WHERE "offset" > first_offset
"""

_CURRENT_COMMITS_SQL = """
current_commits AS (
  SELECT group_id, topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM offset_commits) WHERE rn = 1
)"""

CONSUMER_GROUP_LAG_SQL = _BOTH_TOPICS_SQL + "," + _CURRENT_COMMITS_SQL + """,
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM env GROUP BY topic, "partition")
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
       coalesce(e.log_end_offset, 0) AS log_end_offset,
       CASE WHEN c.committed_offset = -1 THEN NULL ELSE coalesce(e.log_end_offset, 0) - c.committed_offset END AS lag
FROM current_commits c LEFT JOIN ends e ON c.topic = e.topic AND c."partition" = e."partition"
"""

_STUDENT_RECORDS_SQL = """
recs AS (SELECT DISTINCT "partition", "offset", "value", "timestamp" FROM student_topic
         WHERE topic = 'campus.student.events')"""

TOPIC_FROM_GROUP_OFFSETS_SQL = "WITH" + _CURRENT_COMMITS_SQL + "," + _STUDENT_RECORDS_SQL + """
SELECT r."partition", r."offset", decode(r."value") AS "value"
FROM recs r JOIN current_commits c
  ON c.group_id = 'students-loader' AND c.topic = 'campus.student.events' AND c."partition" = r."partition"
WHERE c.committed_offset <> -1 AND r."offset" >= c.committed_offset
"""

TOPIC_FROM_OFFSETS_SQL = "WITH" + _CURRENT_COMMITS_SQL + "," + _STUDENT_RECORDS_SQL + """,
given AS (SELECT * FROM (VALUES (0, 1000), (1, 0), (5, 50)) AS g("partition", start)),
starts AS (
  SELECT "partition", start FROM given
  UNION ALL
  SELECT c."partition", c.committed_offset FROM current_commits c
  WHERE c.group_id = 'students-loader' AND c.topic = 'campus.student.events' AND c.committed_offset <> -1
    AND c."partition" NOT IN (SELECT "partition" FROM given)
)
SELECT r."partition", r."offset", decode(r."value") AS "value"
FROM recs r JOIN starts s ON s."partition" = r."partition" WHERE r."offset" >= s.start
"""

TOPIC_FROM_TIMESTAMP_SQL = "WITH" + _STUDENT_RECORDS_SQL + """,
starts AS (SELECT "partition", min("offset") AS start FROM recs
           WHERE "timestamp" >= TIMESTAMPTZ '2024-03-07 00:00:00+00' GROUP BY "partition")
SELECT r."partition", r."offset", decode(r."value") AS "value"
FROM recs r JOIN starts s ON s."partition" = r."partition" WHERE r."offset" >= s.start
"""

"""Monitoring of the student topic: data quality and event-time lag.

These guide operating the loads: how many records each check rejects per
hour, and how far event time trails broker time - the delay a watermark
would need to accept a given share of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators import records as R
from streamkit.plans.students import STUDENT_CHECKS_SQL
from streamkit.sources.tables import read_envelope

HOUR_MS = 3600 * 1000
# Lag quantiles reported per hour, and the relative accuracy of the estimate.
LAG_QUANTILES = (0.5, 0.9, 0.99)
LAG_ACCURACY = 10000


def _hour_start_ms(ts: F.Column) -> F.Column:
    ms = F.unix_millis(ts)
    return ms - F.pmod(ms, F.lit(HOUR_MS))


def quarantine_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broker hour and reason, the number of student records failing that check."""
    s = R.students(read_envelope(spark, base_dir, "student_topic")).withColumn("reason", R.student_reason())
    bad = R.one_per_record(s.where(F.col("reason").isNotNull()).withColumn("hour_start_ms", _hour_start_ms(F.col("timestamp"))),
                           ["hour_start_ms", "reason"])
    return bad.groupBy("hour_start_ms", "reason").agg(F.count(F.lit(1)).alias("records"))


def event_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broker hour: records with a usable event time, and how far event time trails broker time.

    ``lag_ms = broker time - event time`` (negative when a record is ahead).
    Reports the exact count, minimum, maximum and the number of records more
    than a minute behind, plus approximate quantiles (a partial aggregate,
    so an hour holding most records is still reduced map-side).
    """
    records = R.of_topic(read_envelope(spark, base_dir, "student_topic"), R.STUDENT_TOPIC)
    s = R.with_event_time(R.decode_value(records))
    timed = R.one_per_record(
        s.where(F.col("is_object") & F.col("time_ok")).select(
            "partition", "offset", _hour_start_ms(F.col("timestamp")).alias("hour_start_ms"),
            F.try_subtract(F.unix_millis("timestamp"), F.col("time")).alias("lag_ms")),
        ["hour_start_ms", "lag_ms"])
    q = F.percentile_approx("lag_ms", list(LAG_QUANTILES), LAG_ACCURACY)
    return timed.groupBy("hour_start_ms").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.sum((F.col("lag_ms") > 60_000).cast("long")).alias("over_minute"),
        q.alias("_q"),
    ).select("hour_start_ms", "records", "min_lag_ms", F.col("_q")[0].alias("p50_lag_ms"),
             F.col("_q")[1].alias("p90_lag_ms"), F.col("_q")[2].alias("p99_lag_ms"), "max_lag_ms", "over_minute")


MINUTE_MS = 60 * 1000


def topic_ingest_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and broker minute: rows delivered and distinct records among them.

    The gap between the two is redelivery.  Both topics are read; counts are
    two partial aggregates (per record, then per minute), so a hot minute is
    reduced before the shuffle.
    """
    env = read_envelope(spark, base_dir, "student_topic").unionByName(read_envelope(spark, base_dir, "boxoffice_topic"))
    ms = F.unix_millis("timestamp")
    per_record = env.groupBy("topic", "partition", "offset", (ms - F.pmod(ms, F.lit(MINUTE_MS))).alias("minute_start_ms")) \
        .agg(F.count(F.lit(1)).alias("_rows"))
    return per_record.groupBy("topic", "minute_start_ms").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("records"))


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

# Bad student records per broker hour and reason, from the same checks as the quarantine.
QUARANTINE_REASON_COUNTS_SQL = STUDENT_CHECKS_SQL + """
SELECT (epoch_us("timestamp") // 1000) - (((epoch_us("timestamp") // 1000) % 3600000 + 3600000) % 3600000)
         AS hour_start_ms,
       reason, count(*) AS records
FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2
"""

TOPIC_INGEST_RATE_SQL = """
WITH env AS (
  SELECT topic, "partition", "offset", epoch_us("timestamp") // 1000 AS ms FROM student_topic
  UNION ALL
  SELECT topic, "partition", "offset", epoch_us("timestamp") // 1000 AS ms FROM boxoffice_topic
)
SELECT topic, ms - (((ms % 60000) + 60000) % 60000) AS minute_start_ms,
       count(*) AS "rows", count(DISTINCT ("partition", "offset")) AS records
FROM env GROUP BY 1, 2
"""

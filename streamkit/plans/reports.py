"""Reports over the topics and stores: activity, enrolment, takings, frequent words, and what the loads lost or mixed up.

A single student, name or hour may hold a large share of all records.  Records
are therefore reduced or split by time before they are brought together by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.functions import json as J
from streamkit.functions.text import words
from streamkit.functions.time import utc_text
from streamkit.operators import records as R
from streamkit.operators.history import versions
from streamkit.operators.latest import latest
from streamkit.plans import students as S
from streamkit.session import stored
from streamkit.sources.tables import read_envelope, read_feed, read_table

HOUR_MS, MINUTE_MS = 3_600_000, 60_000
RETRY_TOPIC = "campus.student.events.retry"
# A pause of this length ends a session of activity.
PAUSE_MS = 30 * MINUTE_MS
# The last millisecond of the year 9999.
LAST_MS = 253_402_300_799_999
# Query dates as sent: parted by dashes, by slashes or not at all.
QUERY_DATE = r"\A([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2})\z"
AMOUNT = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _hour(at: str) -> Column:
    ms = F.unix_millis(at)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(HOUR_MS)))


def _sent_as_text(name: str) -> Column:
    return J.field_type(J.field(F.col("doc"), name)) == "STRING"


def sessions(events: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Sessions of ``id, time, subject`` events, each closed by a pause of ``pause_ms``.

    Events in one span of the clock as long as the pause are always in one
    session, so each span is reduced to a row first and only spans are put in order.
    """
    span = events.groupBy("id", F.floor(F.col("time") / F.lit(pause_ms)).alias("_span")).agg(
        F.min("time").alias("_first"), F.max("time").alias("_last"), F.count(F.lit(1)).alias("n"), F.collect_set("subject").alias("_subjects"))
    by_time = Window.partitionBy("id").orderBy("_span")
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(by_time) >= pause_ms, F.lit(True))
    numbered = span.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(by_time))
    return numbered.groupBy("id", "_session").agg(
        F.min("_first").alias("session_start_ms"), F.max("_last").alias("last_event_ms"), F.sum("n").alias("n"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_subjects")))).cast("long").alias("subjects")).drop("_session")


def student_activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of activity of every student, by event time."""
    s = R.with_event_time(R.decode_value(R.of_topic(read_envelope(spark, base_dir, "student_topic"), R.STUDENT_TOPIC)), "id", "subject")
    timed = s.where(F.col("is_object") & _sent_as_text("id") & F.col("time_ok") & F.col("time").between(0, LAST_MS))
    return sessions(R.one_per_record(timed, ["id", "time", "subject"]))


def name_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that several student ids carry, and how often one id's record overwrites another's in stores keyed by name."""
    s = R.with_texts(R.decode_value(R.of_topic(read_envelope(spark, base_dir, "student_topic"), R.STUDENT_TOPIC)), "id", "name")
    named = stored(s.where(F.col("is_object") & F.col("id").isNotNull() & F.col("name").isNotNull()).select(
        "partition", "offset", "timestamp", "id", "name"), "named-records")
    per_id = R.one_per_record(named, ["name", "id"]).groupBy("name", "id").agg(F.count(F.lit(1)).alias("_n"))
    shared = per_id.groupBy("name").agg(F.count(F.lit(1)).alias("ids"), F.sum("_n").alias("records")).where("ids > 1")
    # Each version of a name's id after the first is an overwrite.
    holders = versions(named.select("name", "id", F.lit(True).alias("id__sent"), R.arrival_order().alias("order")), "name", ["id"])
    overwrites = holders.groupBy("name").agg((F.count(F.lit(1)) - 1).alias("overwrites"))
    return shared.join(overwrites, "name").select("name", "ids", "records", "overwrites")


def student_store_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries of the relational table, document index and hash that are missing or differ from the last record sent."""
    env = read_envelope(spark, base_dir, "student_topic")
    # Records are parsed once; a blank age is null in the index and 0 in the other stores.
    age_or_zero, _ = J.integer_field(F.col("doc"), "age", blank_as=0)
    blank = stored(R.students(env).where(R.good_student()).select(
        "partition", "offset", "timestamp", "is_object", "age_bad", "id", *S.STUDENT_COLUMNS, age_or_zero.alias("_age")), "good-students")
    zero = blank.withColumn("age", F.col("_age"))
    hashed = read_table(spark, base_dir, "channel_hash").where(F.col("hash") == S.CHANNEL_HASH)
    stores = {
        "table": (S.replace_changes(zero), read_table(spark, base_dir, "student_table"), "name", S.UPDATED_COLUMNS),
        "index": (S.index_changes(blank), read_table(spark, base_dir, "student_docs"), "id", S.STUDENT_COLUMNS),
        "hash": (S.hash_changes(zero), hashed, "field", ["value"]),
    }
    drift = None
    for store, (changes, held, key, fields) in stores.items():
        sent = latest(changes, [key], F.col("order"), fields).select(F.col(key).alias("key"), F.struct(*fields).alias("_sent"))
        entries = held.select(F.col(key).alias("key"), F.struct(*fields).alias("_held"))
        status = F.when(F.col("_held").isNull(), "missing").when(~F.col("_held").eqNullSafe(F.col("_sent")), "stale")
        rows = sent.join(entries, "key", "left").select(F.lit(store).alias("store"), "key", status.alias("status")).where("status is not null")
        drift = rows if drift is None else drift.unionByName(rows)
    return drift


def boxoffice_hourly_takings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Takings per query date and hour, from snapshots that carry running totals."""
    s = R.boxoffice(read_envelope(spark, base_dir, "boxoffice_topic"))
    kind, sent = J.field_type(J.field(F.col("doc"), "totalBox")), F.col("totalBox")
    amount = F.when((kind == "STRING") & ~sent.rlike(AMOUNT), None).otherwise(sent).try_cast("decimal(38,20)")
    day = F.when(F.col("queryDate").rlike(QUERY_DATE), F.regexp_replace("queryDate", QUERY_DATE, "$1-$3-$4")).try_cast("date")
    read = s.where("is_object").select("partition", "offset", "timestamp", day.alias("query_date"), _hour("timestamp").alias("hour_start"), amount.alias("_amount"))
    usable = read.where(F.col("query_date").isNotNull() & (F.abs("_amount") < F.lit(10**15)))
    hourly = usable.distinct().groupBy("query_date", "hour_start").agg(
        F.count(F.lit(1)).alias("snapshots"), F.round(F.max_by("_amount", R.arrival_order()), 2).cast("decimal(20,2)").alias("total_box"))
    before = F.lag("total_box", 1).over(Window.partitionBy("query_date").orderBy("hour_start"))
    return hourly.withColumn("takings", (F.col("total_box") - F.coalesce(before, F.lit(0))).cast("decimal(20,2)"))


def hourly_top_words(spark: SparkSession, base_dir: str, most: int = 10) -> DataFrame:
    """The ``most`` frequent words of every hour of the text feed; tied words share a rank and all stay."""
    lines = read_feed(spark, base_dir, "text_lines")
    counts = lines.select(_hour("arrived_at").alias("hour_start"), F.explode(words(F.col("line"))).alias("word")).groupBy(
        "hour_start", "word").agg(F.count(F.lit(1)).alias("n"))
    rank = F.rank().over(Window.partitionBy("hour_start").orderBy(F.desc("n")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= most).select("hour_start", "rank", "word", "n")


def retry_topic_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each retried student record with the student's last main record up to its time, and the fields that changed.

    Records meet by student and minute; what a student sent last before a minute is carried over from earlier ones.
    """
    env = read_envelope(spark, base_dir, "student_topic").where(F.col("topic").isin(R.STUDENT_TOPIC, RETRY_TOPIC))
    s = R.with_student_fields(R.decode_value(env))
    good = s.where(R.good_student(("id",)) & _sent_as_text("id") & F.col("time_ok"))
    sent = stored(good.select(
        (F.col("topic") == RETRY_TOPIC).alias("_retry"), "partition", "offset", "timestamp", "id", "time", *S.STUDENT_COLUMNS), "sent-students")
    # Shuffled once, for both what a retry finds within its minute and what each minute leaves to later ones.  Spark can only
    # share the shuffle if both read the same rows, so the keys are required here, before the join asks it of one side.
    rows = sent.withColumn("_minute", F.expr(f"time div {MINUTE_MS}")).where("id is not null and _minute is not null").repartition("id", "_minute")
    main = F.when(~F.col("_retry"), F.struct("partition", "offset", "time", *S.STUDENT_COLUMNS))
    # At equal times main records come first, so a retry finds them.
    order = ["time", "_retry", "timestamp", "partition", "offset"]
    in_minute = Window.partitionBy("id", "_minute").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("id").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy("id", "_minute").agg(
        F.max_by(main, F.when(~F.col("_retry"), F.struct(*order))).alias("_last"), F.max("_retry").alias("_retried"))
    carried = last.withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).where("_retried").select("id", "_minute", "_carried")
    # A main record's fields are only needed in the match, so they are not sorted twice.
    own = [F.when(F.col("_retry"), F.col(c)).alias(c) for c in S.STUDENT_COLUMNS]
    paired = rows.select("_retry", "partition", "offset", "timestamp", "id", "time", "_minute", *own, main.alias("_main"))
    found = paired.withColumn("_own", F.last("_main", ignorenulls=True).over(in_minute)).where("_retry")
    # Copies of main records change nothing, so only retries are reduced to one row each; numbering them keeps the order that the join needs.
    copies = Window.partitionBy("id", "_minute", "partition", "offset", "timestamp", "time", *S.STUDENT_COLUMNS).orderBy("offset")
    retries = found.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    matched = retries.join(carried, ["id", "_minute"]).withColumn("_m", F.coalesce("_own", "_carried"))
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col("_m")[c]), F.lit(c)) for c in S.STUDENT_COLUMNS)))
    return matched.select(
        "partition", "offset", "id", F.col("time").alias("event_time_ms"), F.col("_m.partition").alias("main_partition"),
        F.col("_m.offset").alias("main_offset"), F.col("_m.time").alias("main_time_ms"), F.when(F.col("_m").isNotNull(), changed).alias("changed"))


def school_enrolment_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each school's students at the end of every day, with those who joined and left since the day before."""
    students = R.students(read_envelope(spark, base_dir, "student_topic"))
    changes = stored(S.partial_changes(students).select("id", "school", "school__sent", "order"), "school-changes")
    day = F.to_date(F.substring(utc_text(F.col("at")), 1, 10))
    # One row per calendar day with records.
    calendar = sorted(r["day"] for r in changes.select(F.col("order.timestamp").alias("at")).select(day.alias("day")).distinct().collect())
    states = versions(changes, "id", ["school"]).withColumnRenamed("valid_from", "at").withColumn("day", day)
    evenings = states.groupBy("id", "day").agg(F.max_by(F.struct("school"), "version").alias("_now"))
    moved = evenings.withColumn("_before", F.lag("_now").over(Window.partitionBy("id").orderBy("day"))).where("not _now <=> _before")
    moves = stored(moved.select("day", F.explode(F.array(
        F.struct(F.col("_now.school").alias("school"), F.lit(1).alias("joined"), F.lit(0).alias("departed"), F.lit(True).alias("_real")),
        F.struct(F.col("_before.school").alias("school"), F.lit(0).alias("joined"), F.lit(1).alias("departed"), F.col("_before").isNotNull().alias("_real")),
    )).alias("m")).select("day", "m.*").where("_real").groupBy("day", "school").agg(
        F.sum("joined").alias("joined"), F.sum("departed").alias("departed")), "school-moves")
    by_day = Window.partitionBy("school").orderBy("day")
    running = moves.withColumn("students", F.sum(F.col("joined") - F.col("departed")).over(by_day)).withColumn("_next", F.lead("day").over(by_day))
    days = F.array(*map(F.lit, calendar)) if calendar else F.array().cast("array<date>")
    lasting = F.filter(days, lambda d: (d >= F.col("day")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    daily = running.withColumn("_day", F.explode(lasting)).withColumn("_moved", F.col("_day") == F.col("day"))
    return daily.select(
        F.col("_day").alias("day"), "school", "students", *(F.when(F.col("_moved"), F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("joined", "departed"))
    ).where("students > 0 or departed > 0")

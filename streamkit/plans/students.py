"""Student topic loads: text lines, relational table, document index, hash, routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions import json as J
from streamkit.functions.time import utc_text
from streamkit.operators import records as R
from streamkit.operators import routing, stores
from streamkit.operators.history import versions
from streamkit.operators.latest import latest
from streamkit.session import stored
from streamkit.sources.tables import read_envelope, read_table
from streamkit.sources.topic import from_start

STUDENT_COLUMNS = ["name", "age", "school", "subject"]
UPDATED_COLUMNS = ["age", "school", "subject"]
CHANNEL_HASH = "channel_code"
# Tags of the routing job: the exact name LiMing is a young pupil and a
# primary-school pupil; every other name is a university student.
ROUTE_NAME = "LiMing"
ROUTE_TAGS = ("xiaopengyou", "xiaoxuesheng")
ROUTE_DEFAULT = ("daxuesheng",)
MERGED_BRANCHES = ("xiaoxuesheng", "daxuesheng")


def _students(spark: SparkSession, base_dir: str, age_blank=None) -> DataFrame:
    return R.students(read_envelope(spark, base_dir, "student_topic"), age_blank=age_blank)


def students_to_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good student records projected to the four fields, one row per record."""
    s = _students(spark, base_dir)
    return R.one_per_record(s.where(R.good_student()), STUDENT_COLUMNS)


def replace_changes(students: DataFrame) -> DataFrame:
    """Changes for the relational table: good, named records stamped with broker time."""
    return students.where(R.good_student(("name",))).select(
        *STUDENT_COLUMNS,
        utc_text(F.col("timestamp")).alias("replace_into_time"),
        R.arrival_order().alias("order"),
    )


def students_to_replace_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """REPLACE INTO the student table by exact name; the last record per name wins."""
    changes = replace_changes(_students(spark, base_dir, age_blank=0))
    target = read_table(spark, base_dir, "student_table")
    return stores.replace_by_key(target, changes, ["name"], F.col("order"))


def student_table_catch_up(spark: SparkSession, base_dir: str, group: str = "students-loader", start="group") -> DataFrame:
    """Go on loading the student table from where its consumer group stopped, or from another start."""
    env = read_envelope(spark, base_dir, "student_topic")
    unread = from_start(env, R.STUDENT_TOPIC, start, read_table(spark, base_dir, "offset_commits"), group)
    changes = replace_changes(R.students(unread, age_blank=0))
    return stores.replace_by_key(read_table(spark, base_dir, "student_table"), changes, ["name"], F.col("order"))


def index_changes(students: DataFrame) -> DataFrame:
    """Changes for the document index: good records with an id, dated by broker time."""
    return students.where(R.good_student(("id",))).select(
        "id", *STUDENT_COLUMNS,
        utc_text(F.col("timestamp")).alias("date"),
        R.arrival_order().alias("order"),
    )


def students_to_document_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert documents by id; the last record sets every field it sends, nulls included."""
    changes = index_changes(_students(spark, base_dir))
    target = read_table(spark, base_dir, "student_docs")
    return stores.upsert_documents(target, changes, "id", STUDENT_COLUMNS + ["date"], F.col("order"))


def hash_changes(students: DataFrame) -> DataFrame:
    """HSET commands: hash channel_code, field name, value age::school::subject."""
    good = students.where(R.good_student(("name",))).withColumn("order", R.arrival_order())
    return stores.hash_fields(
        good,
        F.lit(CHANNEL_HASH),
        F.col("name"),
        stores.joined_fields(F.col("age"), F.col("school"), F.col("subject")),
    )


def students_to_channel_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key-value hash after the writes; the last write per (hash, field) wins."""
    changes = hash_changes(_students(spark, base_dir, age_blank=0))
    target = read_table(spark, base_dir, "channel_hash")
    return stores.replace_by_key(target, changes, ["hash", "field"], F.col("order"))


def typed_students(students: DataFrame) -> DataFrame:
    """Records bound to typed students (age and time default to 0); bad ones left out."""
    time, time_ok = R.bound_time()
    good = students.where(R.good_student() & time_ok).withColumn("time", time)
    return R.one_per_record(good, ["id", "name", "age", "school", "subject", "time"])


def route_tags() -> F.Column:
    return routing.tag([(F.col("name") == F.lit(ROUTE_NAME), ROUTE_TAGS)], ROUTE_DEFAULT)


def route_and_merge_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag by name, select the two branches and merge them, labelled by branch."""
    typed = typed_students(_students(spark, base_dir, age_blank=0)).withColumn("tags", route_tags())
    merged = routing.route(typed, "tags", MERGED_BRANCHES)
    return merged.select("partition", "offset", "branch", "id", "name", "age", "school", "subject", "time")


def stream_comap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map the LiMing branch and the other branch, each with its own function, to names.

    Both functions here return the record's identity and name; they are
    column-wise, so the co-map runs in one pass.
    """
    typed = typed_students(_students(spark, base_dir, age_blank=0))
    identity = {"partition": F.col("partition"), "offset": F.col("offset")}
    first = {**identity, "name": F.col("name")}
    second = {**identity, "name": F.col("name")}
    return routing.comap_columns(typed, F.col("name") == F.lit(ROUTE_NAME), first, second)


def latest_student_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest good record of every student id."""
    s = _students(spark, base_dir).where(R.good_student(("id",)))
    s = s.withColumn("time", F.when(F.col("time_ok"), F.col("time")))
    values = ["name", "age", "school", "subject", "time", "partition", "offset"]
    return latest(s, ["id"], R.arrival_order(), values).select("id", *values)


def bad_record_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that fail parsing or typing, with the first failing check as reason."""
    s = _students(spark, base_dir).withColumn("reason", R.student_reason())
    bad = s.where(F.col("reason").isNotNull()).withColumn("value", F.col("value_text"))
    return R.one_per_record(bad, ["reason", "value"])


def jdbc_insert_rows(students: DataFrame) -> DataFrame:
    """Rows the relational insert writes: one per good record."""
    return R.one_per_record(students.where(R.good_student()), STUDENT_COLUMNS).select(*STUDENT_COLUMNS)


def jdbc_insert_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every good record as one inserted row (age defaults to 0)."""
    return jdbc_insert_rows(_students(spark, base_dir, age_blank=0))


def update_changes(students: DataFrame) -> DataFrame:
    """Updates of the relational table: the fields that good, named records set."""
    return students.where(R.good_student(("name",))).select("name", *UPDATED_COLUMNS, R.arrival_order().alias("order"))


def update_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """UPDATE age, school, subject of existing rows from the newest record per name."""
    changes = update_changes(_students(spark, base_dir, age_blank=0))
    target = read_table(spark, base_dir, "student_table")
    return stores.update_by_key(target, changes, ["name"], UPDATED_COLUMNS, F.col("order"))


def partial_changes(students: DataFrame) -> DataFrame:
    """Per record, each field's value and whether the record sent it."""
    doc = F.col("doc")
    cols = []
    for f in STUDENT_COLUMNS:
        cols.append(F.col(f).alias(f))
        cols.append(J.is_present(doc, f).alias(f"{f}__sent"))
    return students.where(R.good_student(("id",))).select("id", *cols, R.arrival_order().alias("order"))


def document_partial_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert by id sending only the fields each record carries."""
    changes = partial_changes(_students(spark, base_dir))
    target = read_table(spark, base_dir, "student_docs")
    return stores.upsert_fields(target, changes, "id", STUDENT_COLUMNS, F.col("order"))


def student_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each student's name, age and school, with its time of validity."""
    return versions(stored(partial_changes(_students(spark, base_dir)), "profile-changes"), "id", ["name", "age", "school"])


def jdbc_student_query(spark: SparkSession, base_dir: str, subject: str = "bigdata") -> DataFrame:
    """Parameterised SELECT on the student table, bound to typed student rows."""
    from streamkit.sources.jdbc import query_students

    return query_students(spark, read_table(spark, base_dir, "student_table"), subject)


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

JDBC_STUDENT_QUERY_SQL = """
SELECT name, age, school, subject FROM student_table WHERE subject = 'bigdata'
"""

# A record fails the first check that does not hold: a value, a JSON object,
# an id, a readable age, a usable time.
STUDENT_CHECKS_SQL = """
WITH recs AS (
  SELECT DISTINCT "partition", "offset", "value", "timestamp" FROM student_topic
  WHERE topic = 'campus.student.events'
),
typed AS (
  SELECT "partition", "offset", "value", "timestamp", decode("value") AS v FROM recs
),
checked AS (
  SELECT "partition", "offset", "timestamp", v,
    CASE
      WHEN "value" IS NULL THEN 'null_value'
      WHEN NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'not_json_object'
      WHEN json_extract_string(v, '$.id') IS NULL THEN 'missing_id'
      WHEN json_type(v, '$.age') IS NOT NULL AND json_type(v, '$.age') <> 'NULL'
           AND json_type(v, '$.age') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
           AND NOT (json_type(v, '$.age') = 'VARCHAR'
                    AND (json_extract_string(v, '$.age') = ''
                         OR regexp_full_match(json_extract_string(v, '$.age'), '-?[0-9]+')))
        THEN 'bad_age'
      WHEN NOT (coalesce(json_type(v, '$.time') IN ('UBIGINT', 'BIGINT'), false)
                OR (coalesce(json_type(v, '$.time') = 'VARCHAR', false)
                    AND regexp_full_match(json_extract_string(v, '$.time'), '-?[0-9]+')
                    AND try_cast(json_extract_string(v, '$.time') AS BIGINT) IS NOT NULL))
        THEN 'bad_time'
    END AS reason
  FROM typed
)"""

BAD_RECORD_QUARANTINE_SQL = STUDENT_CHECKS_SQL + """
SELECT "partition", "offset", reason, v AS "value" FROM checked WHERE reason IS NOT NULL
"""

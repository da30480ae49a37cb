"""Topic records: identity, de-duplication, and typed views of JSON values.

A record is a distinct ``(topic, partition, offset)``.  Redelivered copies
are whole-row equal, so keeping any one of them is exact.  Operators that
keep only the latest row per key do not need to de-duplicate at all, since
copies tie on every column; they skip that shuffle.  Others de-duplicate
after parsing and filtering, on the narrow output columns plus the record
identity, as a hash aggregate (``one_per_record``).

Parsing runs once per row: the parsed document and the typed fields are
materialised behind a generator (``materialize``), which the optimizer does
not see through, so filters on typed fields cannot copy the JSON parse into
every condition that refers to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.functions import json as J

STUDENT_TOPIC = "campus.student.events"
BOXOFFICE_TOPIC = "dash.boxoffice.snapshots"

# Fields of one box-office snapshot, all carried as text.
BOXOFFICE_FIELDS = (
    "splitTotalBox",
    "totalBoxInfo",
    "totalBox",
    "queryDate",
    "splitTotalBoxInfo",
    "totalBoxUnitInfo",
)

def of_topic(envelope: DataFrame, topic: str | None) -> DataFrame:
    """Rows of one topic, or of all topics when ``topic`` is None."""
    return envelope if topic is None else envelope.where(F.col("topic") == topic)


def arrival_order() -> F.Column:
    """Order of records on a topic: broker time, then partition, then offset."""
    return F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))


def materialize(df: DataFrame, columns: dict[str, F.Column]) -> DataFrame:
    """Add ``columns``, each computed once per row.

    The values pass through a one-row ``inline`` generator.  Filters above it
    refer to the generated attributes instead of re-evaluating the
    expressions, which matters for JSON parsing.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def one_per_record(df: DataFrame, columns) -> DataFrame:
    """One row per ``(partition, offset)``, keeping ``columns``.

    Copies are whole-row equal, so a distinct over the record identity and
    the derived columns is exact; it plans as a hash aggregate.
    """
    return df.select("partition", "offset", *columns).distinct()


def decode_value(records: DataFrame) -> DataFrame:
    """Add ``value_text`` (UTF-8), ``doc`` (parsed variant) and ``is_object``."""
    with_text = materialize(records, {"value_text": J.utf8_text("value")})
    # In two steps, because compiled code is faster than the lambda of ``parse_json``.
    wrapped = materialize(with_text, {"_wrapped": J.parse_wrapped("value")})
    parsed = materialize(wrapped, {"doc": J.only_value(F.col("_wrapped"))}).drop("_wrapped")
    return parsed.withColumn("is_object", J.is_json_object(F.col("value_text"), F.col("doc")))


def with_texts(decoded: DataFrame, *texts: str) -> DataFrame:
    """Add the named fields as text."""
    return materialize(decoded, {name: J.field_text(F.col("doc"), F.col("value_text"), name) for name in texts})


def with_event_time(decoded: DataFrame, *texts: str) -> DataFrame:
    """Add ``time`` and ``time_ok``, and only those text fields that are named."""
    doc = F.col("doc")
    fields = {name: J.field_text(doc, F.col("value_text"), name) for name in texts}
    found = materialize(decoded, fields | {"_time": J.field(doc, "time")})
    timed = materialize(found, {"time": J.epoch_value(F.col("_time"))}).drop("_time")
    return timed.withColumn("time_ok", F.col("time").isNotNull())


def with_student_fields(decoded: DataFrame, age_blank=None) -> DataFrame:
    """Type the student fields of decoded records.

    Adds ``id, name, school, subject`` (text), ``age`` with ``age_bad``, and
    ``time`` with ``time_ok`` and ``time_blank`` (missing or JSON null).
    Missing, null or "" ages become ``age_blank``.
    """
    doc, text = F.col("doc"), F.col("value_text")
    age, age_bad = J.integer_field(doc, "age", blank_as=age_blank)
    time, time_ok = J.epoch_field(doc, "time")
    time_v = J.field(doc, "time")
    return materialize(decoded, {
        "id": J.field_text(doc, text, "id"),
        "name": J.field_text(doc, text, "name"),
        "school": J.field_text(doc, text, "school"),
        "subject": J.field_text(doc, text, "subject"),
        "age": age,
        "age_bad": F.col("is_object") & age_bad,
        "time": time,
        "time_ok": time_ok,
        "time_blank": time_v.isNull() | (J.field_type(time_v) == "VOID"),
    })


def student_reason() -> F.Column:
    """The first failing check of a student record, or null when all pass."""
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("is_object"), F.lit("not_json_object"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("age_bad"), F.lit("bad_age"))
        .when(~F.col("time_ok"), F.lit("bad_time"))
    )


def students(envelope: DataFrame, topic: str = STUDENT_TOPIC, age_blank=None) -> DataFrame:
    """Student rows of one topic with typed fields, good and bad alike, copies included."""
    return with_student_fields(decode_value(of_topic(envelope, topic)), age_blank=age_blank)


def good_student(require: tuple[str, ...] = ()) -> F.Column:
    """A JSON object whose age reads, with every field in ``require`` non-null."""
    cond = F.col("is_object") & ~F.col("age_bad")
    for name in require:
        cond = cond & F.col(name).isNotNull()
    return F.coalesce(cond, F.lit(False))


def bound_time() -> tuple[F.Column, F.Column]:
    """Time as bound to a typed record: missing or null gives 0; other bad text fails."""
    value = F.when(F.col("time_blank"), F.lit(0).cast("bigint")).otherwise(F.col("time"))
    ok = F.col("time_blank") | F.col("time_ok")
    return value, ok


def boxoffice(envelope: DataFrame, topic: str = BOXOFFICE_TOPIC) -> DataFrame:
    """Box-office rows of one topic, each field read as text, copies included."""
    decoded = decode_value(of_topic(envelope, topic))
    doc, text = F.col("doc"), F.col("value_text")
    return materialize(decoded, {f: J.field_text(doc, text, f) for f in BOXOFFICE_FIELDS})

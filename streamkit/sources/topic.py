"""Topic reads: values, parsed keys and values, metadata, and start positions.

A topic table is the envelope a topic source returns.  Start positions are
applied as a join of the records to one start offset per partition.  That
table has one row per partition of one topic, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.json import parse_json, utf8_text
from streamkit.operators.records import materialize, of_topic
from streamkit.operators.topic_audit import current_commits


def values(envelope: DataFrame, topic: str | None) -> DataFrame:
    """Each distinct record's ``partition, offset`` and value as UTF-8 text."""
    recs = of_topic(envelope, topic)
    return recs.select("partition", "offset", utf8_text("value").alias("value")).distinct()


def json_pairs(envelope: DataFrame, topic: str | None) -> DataFrame:
    """Each distinct record with its key and value parsed once as JSON trees (VARIANT), readable or not."""
    records = of_topic(envelope, topic).select("partition", "offset", "key", "value").distinct()
    return materialize(records, {"key_json": parse_json("key"), "value_json": parse_json("value")})


def _unreadable() -> Column:
    """A key or value that is present but not JSON."""
    return (F.col("key").isNotNull() & F.col("key_json").isNull()) | (F.col("value").isNotNull() & F.col("value_json").isNull())


def readable_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where(~_unreadable()).select("partition", "offset", "key_json", "value_json")


def unreadable_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where(_unreadable()).select("partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def json_key_value(envelope: DataFrame, topic: str | None) -> DataFrame:
    """Key and value parsed as JSON trees (VARIANT), without topic metadata.

    A null key or value stays null; a non-null one that is not JSON makes
    the record bad, and bad records are left out (see ``json_key_value_bad``).
    """
    return readable_pairs(json_pairs(envelope, topic))


def json_key_value_bad(envelope: DataFrame, topic: str | None) -> DataFrame:
    """Records whose key or value is present but not JSON, for quarantine."""
    return unreadable_pairs(json_pairs(envelope, topic))


def metadata_records(envelope: DataFrame) -> DataFrame:
    """Key and value as text with topic, partition and offset; copies count once."""
    return envelope.select(
        utf8_text("key").alias("key"), utf8_text("value").alias("value"), "topic", "partition", "offset"
    ).distinct()


def _from_starts(envelope: DataFrame, topic: str, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's start; partitions without a start give nothing."""
    recs = of_topic(envelope, topic)
    # ``starts`` has one row per partition of one topic: a bounded broadcast.
    kept = recs.join(F.broadcast(starts), "partition", "inner").where(F.col("offset") >= F.col("_start"))
    return kept.select("partition", "offset", utf8_text("value").alias("value")).distinct()


def group_starts(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Start offset per partition from the group's current commit; -1 commits give none."""
    cur = current_commits(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
    return cur.where(F.col("committed_offset") != -1).select(
        "partition", F.col("committed_offset").alias("_start")
    )


def from_group_offsets(envelope: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Read from the positions the consumer group last committed."""
    return _from_starts(envelope, topic, group_starts(commits, group, topic))


def timestamp_starts(envelope: DataFrame, topic: str, at) -> DataFrame:
    """Per partition, the smallest offset whose broker time is at or after ``at``."""
    recs = of_topic(envelope, topic).where(F.col("timestamp") >= F.lit(at).cast("timestamp"))
    return recs.groupBy("partition").agg(F.min("offset").alias("_start"))


def from_timestamp(envelope: DataFrame, topic: str, at) -> DataFrame:
    """Start each partition at its first record at or after ``at``; later records all follow."""
    return _from_starts(envelope, topic, timestamp_starts(envelope, topic, at))


def from_offsets(
    spark: SparkSession,
    envelope: DataFrame,
    commits: DataFrame,
    topic: str,
    offsets: Mapping[int, int],
    group: str,
) -> DataFrame:
    """Listed partitions start at the given offsets (inclusive); others at the group's commit."""
    given = spark.createDataFrame([(int(p), int(o)) for p, o in offsets.items()], "partition int, _start bigint")
    committed = group_starts(commits, group, topic).join(given.select("partition"), "partition", "left_anti")
    return _from_starts(envelope, topic, given.unionByName(committed))


def start_offsets(envelope: DataFrame, topic: str, start="earliest", commits: DataFrame | None = None,
                  group: str | None = None) -> tuple[dict[int, int], int | None]:
    """The first offset to read in each partition, and the one for partitions not seen yet.

    ``start`` is ``earliest``, ``latest``, ``group`` for the group's committed
    positions, a time, or a mapping from partition to offset, beside which the
    other partitions start at the group's position.  Partitions whose start is
    the group's position give nothing when it has none.
    """
    recs = of_topic(envelope, topic)
    if start == "group" or isinstance(start, Mapping):
        rows = [] if commits is None else group_starts(commits, group, topic).collect()
        return {r["partition"]: r["_start"] for r in rows} | dict({} if start == "group" else start), None
    if start == "earliest":
        return {}, 0
    after_end = recs.groupBy("partition").agg((F.max("offset") + 1).alias("_start")).collect()
    starts = {r["partition"]: r["_start"] for r in after_end}
    if start != "latest":
        starts |= {r["partition"]: r["_start"] for r in timestamp_starts(envelope, topic, start).collect()}
    return starts, 0


def reached(starts: Mapping[int, int], others: int | None) -> Column:
    """True for records at or after their partition's start; without any start a partition gives nothing."""
    given = (F.when(F.col("partition") == p, F.lit(o).cast("long")) for p, o in starts.items())
    return F.col("offset") >= F.coalesce(*given, F.lit(others).cast("long"))


def from_start(envelope: DataFrame, topic: str, start="earliest", commits: DataFrame | None = None,
               group: str | None = None) -> DataFrame:
    """Envelopes of a topic from a start as in ``start_offsets``."""
    return of_topic(envelope, topic).where(reached(*start_offsets(envelope, topic, start, commits, group)))


def end_offsets(envelope: DataFrame, topic: str, as_of) -> DataFrame:
    """Per partition, the last offset present at ``as_of`` (broker time)."""
    recs = of_topic(envelope, topic).where(F.col("timestamp") <= F.lit(as_of).cast("timestamp"))
    return recs.groupBy("partition").agg(F.max("offset").alias("_end"))


def from_latest(envelope: DataFrame, topic: str, started_at) -> DataFrame:
    """Records appended after the job started at ``started_at``.

    Each partition starts after its newest record at start time; a partition
    that was empty then returns everything appended since.
    """
    recs = of_topic(envelope, topic)
    ends = end_offsets(envelope, topic, started_at)
    # One row per partition of one topic: a bounded broadcast.
    joined = recs.join(F.broadcast(ends), "partition", "left_outer")
    kept = joined.where(F.col("_end").isNull() | (F.col("offset") > F.col("_end")))
    return kept.select("partition", "offset", utf8_text("value").alias("value")).distinct()

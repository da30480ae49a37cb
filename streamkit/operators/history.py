"""The versions a record went through when each change sends only some of its fields.

Changes are sorted into ranges of key and order, so a key with most of the
changes lies in many ranges.  Fields are carried forward within each range, and
what earlier ranges leave behind comes from a table with one row per range
and key that crosses into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamkit.session import stored

# Changes are dealt in parts of about this many, so that a task's memory does not grow with the input.
PART_ROWS = 100_000


def versions(changes: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """One row for each state of ``key``: ``key, version, *fields, valid_from, valid_to``.

    ``changes`` holds ``order`` (a struct that starts with ``timestamp``) and, per
    field ``f``, the value ``f`` and a flag ``f__sent``.  A field that is not sent keeps
    its last value, null at first.  A change that alters nothing makes no new
    version, so copies of a change do not count.  ``valid_to`` is null for the newest.
    ``changes`` is read three times: to count it, to sample its ranges and to sort it.
    Store it first if it takes work to make.
    """
    parts = 1 + changes.count() // PART_ROWS
    sent = [F.when(F.col(f"{f}__sent"), F.struct(F.col(f).alias("v"))).alias(f"_{f}") for f in fields]
    ranged = stored(changes.select(key, "order", *sent).repartitionByRange(parts, key, "order").withColumn(
        "_part", F.spark_partition_id()), "ranged-changes")
    in_part = Window.partitionBy(key, "_part").orderBy("order")
    by_part = Window.partitionBy(key).orderBy("_part")
    so_far, earlier = in_part.rowsBetween(Window.unboundedPreceding, 0), by_part.rowsBetween(Window.unboundedPreceding, -1)

    # Only keys that lie in several ranges are in this table, at most one for each border between ranges.
    crossing = ranged.groupBy(key).agg(F.min("_part").alias("_low"), F.max("_part").alias("_high")).where("_low < _high")
    left = ranged.join(F.broadcast(crossing.select(key)), key, "left_semi").groupBy(key, "_part").agg(
        *(F.max_by(f"_{f}", F.when(F.col(f"_{f}").isNotNull(), F.col("order"))).alias(f"_{f}") for f in fields))
    before = stored(left.select(key, "_part", F.lag(F.lit(True)).over(by_part).alias("_known"), *(
        F.last(f"_{f}", ignorenulls=True).over(earlier).alias(f"_before_{f}") for f in fields)), "carried-fields")

    carried = ranged.repartition(parts, key, "_part").join(F.broadcast(before), [key, "_part"], "left")
    state = F.struct(*(F.coalesce(F.last(f"_{f}", ignorenulls=True).over(so_far), F.col(f"_before_{f}"))["v"].alias(f) for f in fields))
    left_behind = F.when(F.col("_known"), F.struct(*(F.col(f"_before_{f}")["v"].alias(f) for f in fields)))
    states = carried.select(key, "_part", "order", state.alias("_state"), left_behind.alias("_left"))
    previous = F.coalesce(F.lag("_state").over(in_part), F.col("_left"))
    changed = stored(states.withColumn("_previous", previous).where("_previous is null or not _state <=> _previous")
                     .select(key, "_part", "order", "_state"), "changed-states")

    counts = changed.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("order").alias("_first"))
    cut = counts.join(F.broadcast(crossing.select(key)), key, "left_semi").select(
        key, "_part", F.sum("_n").over(earlier).alias("_skipped"), F.lead("_first").over(by_part).alias("_next"))
    numbered = changed.repartition(parts, key, "_part").join(F.broadcast(stored(cut, "version-counts")), [key, "_part"], "left")
    version = F.row_number().over(in_part) + F.coalesce("_skipped", F.lit(0))
    until = F.coalesce(F.lead("order").over(in_part), F.col("_next"))["timestamp"]
    return numbered.select(key, version.cast("long").alias("version"), "_state.*", F.col("order")["timestamp"].alias("valid_from"),
                           until.alias("valid_to"))

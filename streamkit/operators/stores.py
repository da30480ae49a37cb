"""Store semantics as pure functions ``(target, changes) -> new target``.

Each store sink is defined by the table it leaves behind.  Changes carry an
``order`` column; the last change per key wins.  Every function reduces the
changes to one row per key first (partial aggregation, skew-safe), then
combines that with the target in one keyed join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.operators.latest import latest


def replace_by_key(target: DataFrame, changes: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """REPLACE INTO: the last change per key replaces the whole row; other rows stay.

    One full outer join of the target with the newest change per key, so the
    changes are computed once.
    """
    values = [c for c in target.columns if c not in keys]
    newest = latest(changes, keys, order, values).withColumn("_replaced", F.lit(True))
    t = target.alias("t")
    n = newest.alias("n")
    cond = [F.col(f"t.{k}") == F.col(f"n.{k}") for k in keys]
    joined = t.join(n, cond, "full_outer")
    replaced = F.coalesce(F.col("n._replaced"), F.lit(False))
    out = [F.when(replaced, F.col(f"n.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in target.columns]
    return joined.select(*out)


def upsert_documents(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    sent: Sequence[str],
    order: Column,
) -> DataFrame:
    """Document upsert: the last change per id sets every field in ``sent``, nulls included.

    Fields of the target outside ``sent`` keep their stored value, and are null
    for new ids.  Ids without a change stay as they are.
    """
    newest = latest(changes, [key], order, list(sent)).withColumn("_sent", F.lit(True))
    t = target.alias("t")
    n = newest.alias("n")
    joined = t.join(n, F.col(f"t.{key}") == F.col(f"n.{key}"), "full_outer")
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.coalesce(F.col(f"n.{key}"), F.col(f"t.{key}")).alias(key))
        elif c in sent:
            out.append(F.when(F.col("n._sent"), F.col(f"n.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def upsert_fields(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    fields: Sequence[str],
    order: Column,
) -> DataFrame:
    """Partial document upsert: per id and field, the value of the last change that sent it.

    ``changes`` holds, per field ``f``, the value ``f`` and a flag ``f__sent``.
    A field never sent keeps the target's value (null for new ids).
    """
    aggs = []
    for f in fields:
        flag = F.col(f"{f}__sent")
        aggs.append(F.max_by(F.col(f), F.when(flag, order)).alias(f))
        aggs.append(F.max(flag.cast("int")).alias(f"{f}__sent"))
    newest = changes.groupBy(key).agg(*aggs).withColumn("_seen", F.lit(True))
    t = target.alias("t")
    n = newest.alias("n")
    joined = t.join(n, F.col(f"t.{key}") == F.col(f"n.{key}"), "full_outer")
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.coalesce(F.col(f"n.{key}"), F.col(f"t.{key}")).alias(key))
        elif c in fields:
            sent = F.coalesce(F.col(f"n.{c}__sent"), F.lit(0)) == 1
            out.append(F.when(sent, F.col(f"n.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def update_by_key(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Column,
) -> DataFrame:
    """UPDATE ... WHERE key = ?: matched rows take the last change's ``columns``; never inserts."""
    newest = latest(changes, keys, order, list(columns)).withColumn("_matched", F.lit(True))
    t = target.alias("t")
    n = newest.alias("n")
    cond = [F.col(f"t.{k}") == F.col(f"n.{k}") for k in keys]
    joined = t.join(n, cond, "left_outer")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("n._matched"), F.col(f"n.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def hash_fields(changes: DataFrame, hash_name: Column, field: Column, value: Column) -> DataFrame:
    """Project changes into HSET form ``(hash, field, value)``, keeping ``order``."""
    return changes.select(
        hash_name.alias("hash"), field.alias("field"), value.alias("value"), F.col("order")
    )


def joined_fields(*parts: Column, sep: str = "::") -> Column:
    """Join values with ``sep``; a null part prints as ``null`` (not skipped)."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("null")) for p in parts])

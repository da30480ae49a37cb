"""Windowed counts and the exact zero-delay watermark.

Sliding windows are ``[s, s + size)`` for every multiple ``s`` of the slide
that covers a time.  Counting explodes each row into its windows and runs a
keyed aggregate with a partial step before the shuffle.

The watermark of a record is the largest event time among records that
arrived strictly before it.  A ``(record, window)`` pair is late when
``window_end - 1 <= watermark``.  That is a prefix maximum over the arrival
order, computed without any single-task pass over the data:

1. range-partition the rows on the arrival order (sampled bounds, so a hot
   time or key is split like any other range), sort within each range;
2. one vectorised pass per range computes the running maximum of earlier
   rows in that range, and tags each row with its range's first key;
3. the result is checkpointed to the shared folder, fixing the ranges;
4. the per-range maxima - one row per range, bounded by the partition count
   - are prefix-scanned, checkpointed too, and broadcast back; each row's
   watermark is the larger of its in-range and earlier-range maxima.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamkit.functions.time import window_starts
from streamkit.session import checkpoint_dir

# Ranges used for the prefix scan when the session sets no shuffle partitions.
DEFAULT_RANGES = 200
# Upper bound on ranges: the per-range table is broadcast, so its row count must stay bounded.
MAX_RANGES = 200_000


def sliding_counts(
    df: DataFrame,
    time_ms: Column,
    keys: Sequence[str],
    size_ms: int,
    slide_ms: int,
    kept: Column | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Count rows per window and key: ``window_start_ms, window_end_ms, *keys, n``.

    ``kept`` optionally drops (row, window) pairs; it may refer to
    ``window_start_ms`` and ``window_end_ms``.  ``earlier`` holds counts in the
    same columns to go on from; they are added in the same aggregate.
    """
    pairs = df.select(*keys, F.explode(window_starts(time_ms, size_ms, slide_ms)).alias("window_start_ms"), *(
        [c for c in df.columns if c not in keys]
    )).withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    if kept is not None:
        pairs = pairs.where(kept)
    windows = ["window_start_ms", "window_end_ms", *keys]
    if earlier is None:
        return pairs.groupBy(*windows).agg(F.count(F.lit(1)).alias("n"))
    counts = pairs.select(*windows, F.lit(1).cast("bigint").alias("n")).unionByName(earlier)
    return counts.groupBy(*windows).agg(F.sum("n").alias("n"))


def sliding_sums(
    df: DataFrame,
    time_ms: Column,
    keys: Sequence[str],
    value: Column,
    size_ms: int,
    slide_ms: int,
) -> DataFrame:
    """Sum ``value`` per window and key: ``window_start_ms, window_end_ms, *keys, total``."""
    pairs = df.select(*keys, value.alias("_v"), F.explode(window_starts(time_ms, size_ms, slide_ms)).alias(
        "window_start_ms")).withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    return pairs.groupBy("window_start_ms", "window_end_ms", *keys).agg(F.sum("_v").alias("total"))


def keyed_sum(df: DataFrame, key: str, value: str) -> DataFrame:
    """Group by a field and sum another (no window), with a partial aggregate before the shuffle."""
    return df.groupBy(key).agg(F.sum(value).alias(value))


def _scan_schema(df: DataFrame, order: Sequence[str]) -> StructType:
    fields = list(df.schema.fields)
    fields.append(StructField("_prior", LongType(), True))
    for i, name in enumerate(order):
        fields.append(StructField(f"_seg{i}", df.schema[name].dataType, False))
    return StructType(fields)


def _range_scan(order: Sequence[str], value: str, drop_repeats: bool):
    """Per range: running max of ``value`` over strictly earlier rows, plus the range's first key."""

    def run(batches):
        carry = None
        first = None
        last_key = None
        for pdf in batches:
            if pdf.empty:
                continue
            if drop_repeats:
                keys = pdf[list(order)]
                same = (keys == keys.shift(1)).all(axis=1)
                if last_key is not None:
                    same.iloc[0] = bool((keys.iloc[0].values == np.array(last_key, dtype=object)).all())
                last_key = tuple(keys.iloc[-1].tolist())
                pdf = pdf[~same.values]
                if pdf.empty:
                    continue
            if first is None:
                first = tuple(pdf[list(order)].iloc[0].tolist())
            vals = pdf[value]
            filled = vals.fillna(np.iinfo(np.int64).min).astype("int64").to_numpy()
            running = np.maximum.accumulate(filled)
            prior = np.empty(len(filled), dtype=np.int64)
            prior[0] = np.iinfo(np.int64).min if carry is None else carry
            prior[1:] = running[:-1]
            if carry is not None:
                prior[1:] = np.maximum(prior[1:], carry)
            carry = int(max(running[-1], prior[0]))
            out = pdf.copy()
            prior_s = pd.Series(prior, index=pdf.index, dtype="Int64")
            out["_prior"] = prior_s.mask(prior_s == np.iinfo(np.int64).min)
            for i, v in enumerate(first):
                out[f"_seg{i}"] = v
            yield out

    return run


def range_count(df: DataFrame) -> int:
    """Ranges for a prefix scan: enough that each holds about one advisory partition of input.

    Uses the optimizer's size estimate of ``df``; the session's shuffle
    partitions are the floor and ``MAX_RANGES`` the ceiling.
    """
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_RANGES)))
    target = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    target_bytes = int(spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(target))
    try:
        estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        size = estimate if isinstance(estimate, int) else int(estimate.toString())
    except Exception:
        return floor
    return max(floor, min(MAX_RANGES, -(-size // max(target_bytes, 1))))


def prior_max(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    out: str = "watermark_ms",
    drop_repeats: bool = False,
    ranges: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``out``: the largest non-null ``value`` among rows strictly earlier in ``order``.

    ``order`` must be a total order of the rows (repeats are allowed only
    with ``drop_repeats``, which keeps one of each run of equal order keys -
    redelivered copies).  The first row gets null.

    ``prepare`` maps the range-partitioned, sorted rows with narrow steps
    (parsing, filtering, projecting), which keep the order within each range.
    Passing raw rows plus ``prepare`` means the range sampling pass reads the
    raw rows only, so expensive parsing runs once.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if ranges is None:
        ranges = range_count(df)
    ranged = df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    if prepare is not None:
        ranged = prepare(ranged)
    schema = _scan_schema(ranged, order)
    scanned = ranged.mapInPandas(_range_scan(list(order), value, drop_repeats), schema).checkpoint(eager=True)
    segs = [f"_seg{i}" for i in range(len(order))]
    per_range = scanned.groupBy(*segs).agg(F.max(value).alias("_range_max"))
    earlier = Window.orderBy(*segs).rowsBetween(Window.unboundedPreceding, -1)
    # Kept, so that a result that is read several times does not scan all rows for them each time.
    before = per_range.select(*segs, F.max("_range_max").over(earlier).alias("_before")).checkpoint(eager=True)
    # One row per range: bounded by the number of ranges, so broadcasting is safe.
    joined = scanned.join(F.broadcast(before), segs, "inner")
    return joined.withColumn(out, F.greatest(F.col("_prior"), F.col("_before"))).drop("_prior", "_before", *segs)


def late_flag(watermark: Column, window_end: Column) -> Column:
    """A (record, window) pair is late when ``end - 1 <= watermark``."""
    return F.coalesce(window_end - F.lit(1) <= watermark, F.lit(False))


def dropped_records(marked: DataFrame, ident: Sequence[str], size_ms: int, slide_ms: int) -> DataFrame:
    """Records (``time``, ``watermark_ms``) that are late for every one of their windows.

    Even the last window of such a record ends at or before the watermark it
    meets.  ``lateness_ms`` is how far its event time trails that watermark.
    """
    last_start = F.try_subtract(F.col("time"), F.pmod(F.col("time"), F.lit(slide_ms)))
    # A window that ends beyond 64 bits is never over.
    dropped = late_flag(F.col("watermark_ms"), F.try_add(last_start, F.lit(size_ms)))
    return marked.where(dropped).select(
        *ident, F.col("time").alias("event_time_ms"), "watermark_ms",
        F.try_subtract(F.col("watermark_ms"), F.col("time")).alias("lateness_ms"),
    )

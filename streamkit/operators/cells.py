"""Versioned wide-column cells: puts, family deletes, current state and lookups.

The cell table has one row per cell version:
``(row_key, family, qualifier, version, value BINARY)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.functions.json import utf8_text

CELL = ["row_key", "family", "qualifier"]
CELL_VERSION = CELL + ["version"]
CELL_COLUMNS = CELL_VERSION + ["value"]


def visible_cells(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Cells left after family delete markers.

    A marker removes every cell of its row and family at or below its
    version.  Markers are first reduced to the highest version per
    ``(row_key, family)`` - removing at or below the highest marker is the same
    as removing at or below any - so the anti join has one row per key.
    """
    reach = deletes.groupBy("row_key", "family").agg(F.max("version").alias("_del_version"))
    c = cells.alias("c")
    d = reach.alias("d")
    cond = (
        (F.col("c.row_key") == F.col("d.row_key"))
        & (F.col("c.family") == F.col("d.family"))
        & (F.col("d._del_version") >= F.col("c.version"))
    )
    return c.join(d, cond, "left_anti")


def current_cells(cells: DataFrame) -> DataFrame:
    """Newest version of every cell, with that version's value."""
    return cells.groupBy(*CELL).agg(
        F.max_by(F.struct("version", "value"), F.col("version")).alias("_c")
    ).select(*CELL, F.col("_c.version").alias("version"), F.col("_c.value").alias("value"))


def put_cells(cells: DataFrame, puts: DataFrame, order: Column) -> DataFrame:
    """Append puts to the cell table; for one cell version the later write wins.

    Existing cells count as written before every put.  ``order`` ranks the
    puts among themselves.
    """
    order_type = puts.select(order.alias("o")).schema["o"].dataType
    before_all = F.lit(None).cast(order_type)
    ranked_old = cells.select(*CELL_COLUMNS, F.struct(F.lit(0).alias("src"), before_all.alias("o")).alias("_ord"))
    ranked_new = puts.select(*CELL_COLUMNS, F.struct(F.lit(1).alias("src"), order.alias("o")).alias("_ord"))
    both = ranked_old.unionByName(ranked_new, allowMissingColumns=False)
    return both.groupBy(*CELL_VERSION).agg(F.max_by(F.col("value"), F.col("_ord")).alias("value"))


def wide_to_cells(
    rows: DataFrame,
    row_key: Column,
    family: Column,
    qualifiers: Sequence[str],
    version: Column,
) -> DataFrame:
    """Unpivot wide rows into cells, one per non-null qualifier column (text stored as UTF-8 bytes)."""
    pairs = F.array(
        *[F.struct(F.lit(q).alias("q"), F.col(q).cast("string").alias("v")) for q in qualifiers]
    )
    return (
        rows.select(row_key.alias("row_key"), family.alias("family"), version.alias("version"), "order",
                    F.explode(pairs).alias("_p"))
        .where(F.col("_p.v").isNotNull())
        .select("row_key", "family", F.col("_p.q").alias("qualifier"), "version",
                F.col("_p.v").cast("binary").alias("value"), "order")
    )


def cell_lookup(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Newest visible value of one cell per request; null version and value when none."""
    r = requests.alias("r")
    c = current.alias("c")
    cond = [F.col(f"r.{k}") == F.col(f"c.{k}") for k in CELL]
    return r.join(c, cond, "left_outer").select(
        F.col("r.request_id").alias("request_id"),
        F.col("c.version").alias("version"),
        utf8_text(F.col("c.value")).alias("value"),
    )


def family_lookup(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Newest visible value of every column in the requested row and family."""
    r = requests.alias("r")
    c = current.alias("c")
    cond = [F.col("r.row_key") == F.col("c.row_key"), F.col("r.family") == F.col("c.family")]
    return r.join(c, cond, "inner").select(
        F.col("r.request_id").alias("request_id"),
        F.col("c.qualifier").alias("qualifier"),
        F.col("c.version").alias("version"),
        utf8_text(F.col("c.value")).alias("value"),
    )


def newest_versions(cells: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` newest distinct versions of every cell.

    ``dense_rank`` with a ``<= n`` filter plans a map-side group limit before
    the shuffle, so a cell with many versions sends at most ``n`` per task.
    """
    w = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    return (
        cells.withColumn("_rank", F.dense_rank().over(w))
        .where(F.col("_rank") <= n)
        .select(*CELL_COLUMNS)
        .distinct()
    )

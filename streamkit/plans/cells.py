"""Wide-column cell state and lookups after family deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators import cells as C
from streamkit.sources.tables import read_table

VERSIONS_KEPT = 5


def _visible(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.visible_cells(read_table(spark, base_dir, "box_cells"), read_table(spark, base_dir, "cell_deletes"))


def family_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells remaining after the delete markers, one row per cell version."""
    return _visible(spark, base_dir).select(*C.CELL_COLUMNS).distinct()


def cells_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest visible version of every cell."""
    return C.current_cells(_visible(spark, base_dir))


def cell_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest visible value for each single-cell request (null when none)."""
    gets = read_table(spark, base_dir, "cell_gets").where(F.col("qualifier").isNotNull())
    return C.cell_lookup(gets, C.current_cells(_visible(spark, base_dir)))


def family_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest visible value of every column for each whole-family request."""
    gets = read_table(spark, base_dir, "cell_gets").where(F.col("qualifier").isNull())
    return C.family_lookup(gets, C.current_cells(_visible(spark, base_dir)))


def family_versions(spark: SparkSession, base_dir: str, n: int = VERSIONS_KEPT) -> DataFrame:
    """Up to ``n`` newest visible versions of every column for each whole-family request."""
    gets = read_table(spark, base_dir, "cell_gets").where(F.col("qualifier").isNull())
    return C.family_lookup(gets, C.newest_versions(_visible(spark, base_dir), n))


# ---- reference SQL (DuckDB, tables registered as views under their names) ----

_VISIBLE_CELLS_SQL = """
WITH visible AS (
  SELECT DISTINCT c.* FROM box_cells c
  WHERE NOT EXISTS (SELECT 1 FROM cell_deletes d
                    WHERE d.row_key = c.row_key AND d.family = c.family AND d.version >= c.version)
)"""

FAMILY_DELETE_SQL = _VISIBLE_CELLS_SQL + """
SELECT row_key, family, qualifier, version, "value" FROM visible
"""

CELLS_CURRENT_STATE_SQL = _VISIBLE_CELLS_SQL + """
SELECT row_key, family, qualifier, max(version) AS version, arg_max("value", version) AS "value"
FROM visible GROUP BY row_key, family, qualifier
"""

"""Sharding with a consistent-hash ring, virtual nodes and bounded loads.

Every shard owns many points of a ring.  A document hashes to a cell of the
ring and belongs to the next point clockwise.  Shards have fixed capacities;
what overflows a full shard continues clockwise to the next point whose shard
has room.  Capacities differ by one row at most and add up to the number of
documents, so the shards are balanced exactly, and only the overflow leaves
its home shard.

The placement needs one count per cell, never the documents themselves, so
its size depends on the ring and not on the data.  All work on documents is
JVM-side column work: one aggregate, one broadcast join against the ring and
one sort of narrow rows per cell.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.session import stored
from streamkit.sources.tables import read_table

# Cells of the ring.  Each is sorted on its own, so their number bounds the rows per sort.
CELLS = 16_384
VIRTUAL_NODES = 256


def ring(spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[int]:
    """The home shard of every cell: the owner of the next virtual node clockwise."""
    points = (
        spark.range(shards).withColumn("node", F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))))
        .select(F.pmod(F.xxhash64("id", "node"), F.lit(cells)).alias("cell"), "id")
        .groupBy("cell").agg(F.min("id").alias("shard")).orderBy("cell").collect()
    )
    owner = [0] * cells
    following = points[0]["shard"]
    at = len(points) - 1
    for cell in range(cells - 1, -1, -1):
        if at >= 0 and points[at]["cell"] == cell:
            following = points[at]["shard"]
            at -= 1
        owner[cell] = following
    return owner


def place(counts: dict[int, int], owner: list[int], shards: int) -> list[tuple[int, int, int, int]]:
    """Split every cell's rows over the shards: ``(cell, first, shard, slot)``.

    Rows ``first`` and on of the cell, up to the next entry, go to ``shard``
    from ``slot`` on.  Home rows are seated first, so that only overflow moves.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    pieces, overflow = [], []
    for cell in sorted(counts):
        home, n = owner[cell], counts[cell]
        seated = min(n, room[home] - used[home])
        if seated:
            pieces.append((cell, 0, home, used[home]))
            used[home] += seated
        if seated < n:
            overflow.append((cell, seated, n))
    for cell, first, n in overflow:
        at = cell
        while first < n:
            at = (at + 1) % len(owner)
            shard = owner[at]
            moved = min(n - first, room[shard] - used[shard])
            if moved:
                pieces.append((cell, first, shard, used[shard]))
                used[shard] += moved
                first += moved
    return pieces


def bounded_shards(
    rows: DataFrame, key: str, order: list[str], shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS
) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; shard sizes differ by one row at most.

    ``key`` decides a row's place on the ring; ``order`` breaks ties between
    equal keys, so that a recomputed task gives the same slots.  ``slot``
    counts up from 0 within a shard without gaps.  Null keys share one place
    on the ring, rows that are equal in all of these columns take
    neighbouring slots, and an empty input gives an empty result.
    """
    spark = rows.sparkSession
    home = rows.withColumn("_cell", F.pmod(F.xxhash64(F.col(key)), F.lit(cells)).cast("int"))
    # At most one row per cell of the ring reaches the driver.
    counts = {r["_cell"]: r["count"] for r in home.groupBy("_cell").count().collect()}
    pieces = place(counts, ring(spark, shards, virtual_nodes, cells), shards)
    by_cell: dict[int, list] = {}
    for cell, first, shard, slot in pieces:
        by_cell.setdefault(cell, []).append({"first": first, "shard": shard, "slot": slot})
    table = json.dumps([{"_cell": c, "_pieces": p} for c, p in by_cell.items()])
    seats = spark.range(1).select(F.inline(F.from_json(
        F.lit(table), "array<struct<_cell:int,_pieces:array<struct<first:bigint,shard:int,slot:bigint>>>>")))
    ranked = home.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_cell").orderBy(F.xxhash64(key), key, *order)) - F.lit(1))
    seat = F.element_at(F.filter("_pieces", lambda p: p["first"] <= F.col("_rank")), -1)
    return (
        ranked.join(F.broadcast(seats), "_cell").withColumn("_seat", seat)
        .withColumn("shard", F.col("_seat.shard"))
        .withColumn("slot", F.col("_seat.slot") + F.col("_rank") - F.col("_seat.first"))
        .drop("_cell", "_rank", "_pieces", "_seat")
    )


def shard_documents(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """Every document with its shard and its slot there, for writing ``shards`` equal training files."""
    narrow = stored(
        read_table(spark, base_dir, "documents").select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + F.lit(1)).alias("size"),
            F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        ), "document-sizes")
    return bounded_shards(narrow, "doc_id", ["text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

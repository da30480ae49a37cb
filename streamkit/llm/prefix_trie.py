"""The trie of conversation prefixes: what conversations share from their first turn on.

Conversations are cut into blocks of a few turns.  The digest of a block covers
every turn up to its end, so equal digests mean equal conversations so far.

1. Conversations are grouped by these block digests, one row per block and not per turn.
2. Where all conversations that go on from a place go on with the same block, the
   turns inside it have the same members, and nothing more is compared.
3. Only inside blocks where siblings diverge are the turn boundaries refined, from
   one row per distinct block.

Totals over subtrees need no walk over levels.  Each node is represented by its
smallest member, so a conversation's nodes carry their totals towards its first
turn, and a node adds up its members.

A conversation of any length may lie in several parts, which ``_running``
joins, and every grouping has a partial step.  A prefix that a third of all
conversations share therefore costs one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.llm.sized import small_or_shuffled
from streamkit.session import stored

BLOCK_TURNS = 4
# Ids of one place are joined to texts of about this many characters before they are hashed in order.
CHUNK_CHARS = 1 << 16
ROOT = "named_struct('a', 0L, 'b', 0L)"
NODES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _running(turns: DataFrame, cut: DataFrame, totals: dict[str, tuple[str, Column]], order: Column, part_order: Column) -> DataFrame:
    """Add running totals over the turns of each conversation in this order.

    ``totals`` maps a column's name to its aggregate, ``sum`` or ``bit_xor``, and
    the value to add up.  The conversations in ``cut`` lie in more than one part
    and take what came before from a table of their parts.
    """
    within = Window.partitionBy("conv_id", "part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy(part_order).rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.join(F.broadcast(cut), "conv_id", "left_semi").groupBy("conv_id", "part").agg(
        *(getattr(F, add)(value).alias(name) for name, (add, value) in totals.items()))
    carried = stored(parts.select("conv_id", "part", *(
        F.coalesce(getattr(F, add)(name).over(before), F.lit(0).cast("long")).alias(f"_{name}")
        for name, (add, _) in totals.items())), "carried-totals")
    here = turns.select("*", *(getattr(F, add)(value).over(within).alias(name) for name, (add, value) in totals.items()))
    here = here.join(F.broadcast(carried), ["conv_id", "part"], "left").na.fill(0, [f"_{name}" for name in totals])
    for name, (add, _) in totals.items():
        here = here.withColumn(name, F.col(name) + F.col(f"_{name}") if add == "sum" else F.col(name).bitwiseXOR(F.col(f"_{name}")))
    return here.drop(*(f"_{name}" for name in totals))


def _prefixes(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each turn as ``conv_id, part, depth, size``, with ``node``, the digest of all turns up to it, and ``parent``.

    The second table names the conversations that lie in more than one part.

    The digest is the exclusive or of 128-bit hashes of depth, role and text.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    narrow = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.length(text).cast("long").alias("size"), F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"))
    ranged = stored(narrow.repartitionByRange("conv_id", F.asc_nulls_first("turn"), "role", "x").withColumn(
        "part", F.spark_partition_id()), "turns")
    # At most one conversation for each border between parts.
    cut = stored(ranged.groupBy("conv_id").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                 .where("low < high").select("conv_id"), "cut-conversations")
    by_turn = F.struct(F.col("turn").isNotNull(), "turn", "role", "x")
    numbered = stored(_running(ranged, cut, {"depth": ("sum", F.lit(1).cast("long"))}, by_turn, F.col("part"))
                      .drop("turn", "role"), "numbered-turns")
    hashed = numbered.withColumn("x", F.xxhash64("depth", "x")).withColumn("y", F.xxhash64("depth", "y"))
    numbered = _running(hashed, cut, {"a": ("bit_xor", F.col("x")), "b": ("bit_xor", F.col("y"))}, F.col("depth"), F.col("part"))
    parent = F.struct(F.col("a").bitwiseXOR(F.col("x")).alias("a"), F.col("b").bitwiseXOR(F.col("y")).alias("b"))
    return stored(numbered.select("conv_id", "part", "depth", "size", F.struct("a", "b").alias("node"), parent.alias("parent")), "prefixes"), cut


def _members(prefixes: DataFrame, block_turns: int) -> DataFrame:
    """All nodes below the root: ``node, parent, depth, size``, the number ``n_convs`` and the smallest of their members."""
    turn = F.struct("depth", "node", "parent", "size")
    blocks = prefixes.groupBy("conv_id", F.expr(f"(depth - 1) div {block_turns}").alias("_block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    groups = stored(
        blocks.groupBy(F.element_at("turns", -1)["node"].alias("end"), F.get("turns", F.lit(0))["parent"].alias("start"))
        .agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("turns").alias("turns")), "blocks")
    diverging = stored(groups.groupBy("start").count().where("count > 1").select("start"), "diverging-blocks")
    few = small_or_shuffled(diverging)
    each = ("n_convs", "conv_id", F.explode("turns").alias("turn"))
    straight = groups.join(few, "start", "left_anti").select(*each).select("turn.*", "n_convs", "conv_id")
    refined = groups.join(few, "start", "left_semi").select(*each).groupBy("turn").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")).select("turn.*", "n_convs", "conv_id")
    return straight.unionByName(refined)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the texts of each node in order; rows of one node follow each other."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.record_batch({"a": pa.array([node[0]], pa.int64()), "b": pa.array([node[1]], pa.int64()),
                                "ends_sha256": pa.array([digest.hexdigest()])})

    for batch in batches:
        for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids")), strict=True):
            if (a, b) != node:
                if node:
                    yield row()
                node, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if node:
        yield row()


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node to texts of bounded length."""
    held, size, node, first = [], 0, None, 0

    def row() -> pa.RecordBatch:
        values = {"a": node[0], "b": node[1], "first": first}
        return pa.record_batch({k: pa.array([v], pa.int64()) for k, v in values.items()} | {"ids": pa.array([",".join(held)])})

    for batch in batches:
        for a, b, conv in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "conv_id")), strict=True):
            if held and ((a, b) != node or size > CHUNK_CHARS):
                yield row()
                held, size = [], 0
            if not held:
                node, first = (a, b), conv
            held.append(str(conv))
            size += len(held[-1]) + 1
    if held:
        yield row()


def _ends(last: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    Ids of one node are sorted and joined in as many tasks as they fill; only
    the joined texts meet in one task, which hashes them as a stream.
    """
    counted = stored(last.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")), "endings")
    alone = counted.where("n = 1").select("node", F.sha2(F.col("conv_id").cast("string"), 256).alias("ends_sha256"))
    several = last.join(counted.where("n > 1").select("node"), "node", "left_semi").select("node.a", "node.b", "conv_id")
    joined = stored(
        several.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
        .mapInArrow(_joined, "a long, b long, first long, ids string"), "joined-ids")
    hashed = joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(
        _hashed, "a long, b long, ends_sha256 string")
    return alone.unionByName(hashed.select(F.struct("a", "b").alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node of the trie of ``conv_id, turn, role, text``, the root included.

    A node stands for a distinct sequence of first turns, and its members are
    the conversations that start with it.  ``conv_id`` is the smallest member and
    names the node together with ``depth``, its number of turns; ``parent_conv_id``
    is null at the root.  ``n_convs``, ``n_children`` and ``n_leaves`` count members,
    children and the childless nodes of the subtree.  ``saved_tokens`` is what the
    subtree saves, in characters, when every shared turn is held once.
    ``ends_sha256`` is a digest of the ids of conversations that end here.

    Turns are ordered by number, null first, then by role and a hash of the
    text; a repeated row is a turn of its own.  Null roles and texts read as empty.  Turns without
    a ``conv_id`` belong to no conversation.  ``conv_ids`` names further
    conversations, which may have no turns and then end at the root.  Without any
    conversation there are no nodes.
    """
    prefixes, cut = _prefixes(turns)
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    if conv_ids is not None:
        known = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        last = last.unionByName(known.join(last, "conv_id", "left_anti").withColumn("node", F.expr(ROOT)))
    last = stored(last, "last-turns")
    root = last.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), F.expr(ROOT).alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"),
        F.lit(0).cast("long").alias("size"), "n_convs", "conv_id")
    nodes = stored(_members(prefixes, block_turns).unionByName(root), "nodes")

    children = stored(nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")), "children")
    own = nodes.join(children, "node", "left").select(
        "conv_id", "depth", (F.col("n_convs") - 1).alias("_shared"), "size", F.col("n_children").isNull().cast("long").alias("_leaf"))
    own = stored(own.select("conv_id", "depth", (F.col("_shared") * F.col("size")).alias("saved_tokens"), F.col("_leaf").alias("n_leaves")), "own-totals")
    telling = prefixes.join(own.where("depth > 0").select("conv_id").distinct(), "conv_id", "left_semi")
    path = telling.join(own, ["conv_id", "depth"], "left").na.fill(0, ["saved_tokens", "n_leaves"])
    totals = ("saved_tokens", "n_leaves")
    path = _running(path.select("conv_id", "part", "depth", "node", *(F.col(name).alias(f"own_{name}") for name in totals)), cut,
                    {name: ("sum", F.col(f"own_{name}")) for name in totals}, F.desc("depth"), F.desc("part"))
    summed = path.groupBy("node").agg(*(F.sum(name).alias(name) for name in totals))
    whole = own.agg(*(F.sum(name).alias(name) for name in totals)).select(F.expr(ROOT).alias("node"), *totals)

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(children, "node", "left").join(summed.unionByName(whole), "node").join(_ends(last), "node", "left")
        .join(parents, "parent", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(*NODES)
    )

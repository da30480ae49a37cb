"""Near-duplicate documents by a grouped prefix join on word n-grams.

Two documents link when their sets of n-grams have a Jaccard similarity of
at least ``PERCENT`` / 100.  In any one order of all n-grams, similar sets
share an element of their prefixes, a fifth of each set.  The order here puts
common n-grams last, by counts over the whole corpus in a table of fixed
size, so boilerplate rarely enters a prefix.

Equal sets are one node.  Nodes with the same size and prefix form a group,
and only group leaders enter the inverted lists.  Links are found in two
passes:

1. every member of a list is compared with the list's head, and every
   node with its group's leader, which joins most copies of a text;
2. in lists that still hold several components, the members are compared in
   blocks, by small marks of their elements, and only pairs of different
   components that can be similar leave a block.

Pairs are verified on whole sets, which are built for these pairs alone.  As the
pairs left out lie in one component already, the components are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.llm.components import components
from streamkit.llm.hashing import LOWER, hashed_texts, mixed, sequences
from streamkit.llm.sized import small_or_shuffled, without_rows
from streamkit.session import small_batches, stored
from streamkit.sources.tables import read_table

WORDS = 5
PERCENT = 80
# Counters of n-gram occurrences, kept in blocks so that they can be summed in parallel.
COUNTERS = 1 << 20
BLOCKS = 64
# Parts of the hash space in which two sets are compared before whole sets are.
PARTS = 64
# The largest count a profile can hold; a set with a larger one has this in all parts.
MOST_COUNTED = np.iinfo(np.int16).max
UNBOUNDED = 1 << 40
# Nodes of a long list that are compared with each other at once, and the most cells that their marks are spread over.
BLOCK_NODES, MOST_CELLS = 512, 1 << 13


# Token layout: how common the n-gram is in the top bits, then its hash, so tokens sort with common ones last.
COMMON_BITS = 6


def ngrams(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of all n-grams of each text: ``(first row, hashes, bounds)``.

    A text of fewer than ``n`` words has its whole word sequence as its only n-gram.
    """
    for first, words, bounds in hashed_texts(texts, LOWER):
        counts = np.diff(bounds)
        found = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
        ends = np.concatenate([[0], np.cumsum(found)])
        at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], found)
        grams = np.concatenate([sequences(words, n), np.zeros(n - 1, np.uint64)])[at] if len(at) else words[:0]
        for i in np.flatnonzero((counts > 0) & (counts < n)):
            grams[ends[i]] = sequences(words[bounds[i]:bounds[i + 1]], int(counts[i]))[0]
        yield first, grams, ends


def commonness(counts: np.ndarray) -> np.ndarray:
    """A class per counter: 0 up to the usual count, then two classes for each doubling of the excess."""
    usual = counts.mean()
    excess = (counts - usual) / np.sqrt(max(usual, 1.0))
    return np.clip(2 * np.log2(np.maximum(excess / 2, 1)), 0, (1 << COMMON_BITS) - 1).astype(np.uint64)


def ngram_sets(texts: pa.Array, common: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each text's set of n-grams as tokens in the global order: ``(first row, tokens, bounds)``."""
    for first, grams, ends in ngrams(texts, n):
        top = common[(grams % np.uint64(COUNTERS)).astype(np.int64)] << np.uint64(64 - COMMON_BITS)
        tokens = top | (grams >> np.uint64(COMMON_BITS))
        new = np.ones(len(tokens), bool)
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            tokens[start:end].sort()
        new[1:] = tokens[1:] != tokens[:-1]
        new[ends[:-1][ends[:-1] < len(tokens)]] = True
        yield first, tokens[new], np.concatenate([[0], np.cumsum(new)])[ends]


def ngram_counts(docs: DataFrame, n: int = WORDS) -> np.ndarray:
    """How often n-grams occur over all documents, in ``COUNTERS`` shared counters.

    Each task sends one compressed table of counters and each block is summed as a
    stream, so neither tasks nor the driver hold more than the fixed table.
    """
    size = COUNTERS // BLOCKS

    def blocks(of: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch({"block": pa.array(list(of), pa.int32()),
                                "counts": pa.array([zlib.compress(c.tobytes(), 1) for c in of.values()], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, grams, _ in ngrams(batch.column("text"), n):
                total += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield blocks({b: total[b * size:(b + 1) * size] for b in range(BLOCKS)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(zlib.decompress(counts.as_py()), np.int64)
        yield blocks(total)

    schema = "block int, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition(BLOCKS, "block").mapInArrow(add, schema)
    table = np.zeros(COUNTERS, np.int64)
    for row in summed.collect():
        table[row["block"] * size:(row["block"] + 1) * size] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return table


def _node(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set: equal sets have equal numbers."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(tokens))])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _prefixes(docs: DataFrame, common: np.ndarray, n: int, percent: int) -> DataFrame:
    """Per document: ``doc_id``, ``text_hash``, set ``size``, ``node``, and the set's ``prefix`` with its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, bounds in ngram_sets(batch.column("text"), common, n):
                sizes = np.diff(bounds)
                length = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                ends = np.concatenate([[0], np.cumsum(length)])
                prefix = tokens[np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], length)]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, len(sizes)),
                    "text_hash": batch.column("text_hash").slice(first, len(sizes)), "size": pa.array(sizes),
                    "node": pa.array(_node(tokens, bounds)), "prefix_hash": pa.array(_node(prefix, ends)),
                    "prefix": _lists(prefix, ends)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, size long, node long, prefix_hash long, prefix array<long>")


def _profiles(tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """How many tokens of each set fall into each of ``PARTS`` parts of the hash space."""
    rows = len(bounds) - 1
    part = np.repeat(np.arange(rows) * PARTS, np.diff(bounds)) + (tokens % np.uint64(PARTS)).astype(np.int64)
    counts = np.bincount(part, minlength=rows * PARTS).reshape(-1, PARTS)
    counts[(counts > MOST_COUNTED).any(axis=1)] = MOST_COUNTED
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * PARTS, pa.int32()), pa.array(counts.ravel().astype(np.int16)))


def _sets(texts: DataFrame, common: np.ndarray, n: int) -> DataFrame:
    """Size, profile, 16-bit marks and cells of each set; a text's whole set takes four times the room of its marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, bounds in ngram_sets(batch.column("text"), common, n):
                marks = np.repeat(np.arange(len(bounds) - 1) << 16, np.diff(bounds)) | (tokens & np.uint64(0xFFFF)).astype(np.int64)
                marks = np.unique(marks)
                edges = np.searchsorted(marks, np.arange(len(bounds)) << 16)
                marks = (marks & 0xFFFF).astype(np.uint16)
                yield pa.record_batch({
                    "node": pa.array(_node(tokens, bounds)), "size": pa.array(np.diff(bounds)), "profile": _profiles(tokens, bounds),
                    "marks": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(marks.view(np.int16))),
                    "cells": pa.array([cells(marks[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())})

    return texts.select("text").mapInArrow(run, "node long, size long, profile array<short>, marks array<short>, cells binary")


def _whole_sets(texts: DataFrame, common: np.ndarray, n: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, bounds in ngram_sets(batch.column("text"), common, n):
                yield pa.record_batch({"node": pa.array(_node(tokens, bounds)), "size": pa.array(np.diff(bounds)),
                                       "tokens": _lists(tokens, bounds)})

    return texts.select("text").mapInArrow(run, "node long, size long, tokens array<long>")


def _most_shared(x: str, y: str) -> Column:
    """An upper bound of the elements two sets share: part by part, the smaller of both counts.

    Two sets too large for their profiles have no bound here.
    """
    return F.aggregate(
        F.zip_with(x, y, lambda m, n: F.least(m, n)), F.lit(0), lambda total, n: total + n,
        lambda total: F.when(total < PARTS * int(MOST_COUNTED), total.cast("long")).otherwise(F.lit(UNBOUNDED)))


def _both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Pairs with these columns of both sets, named ``a_...`` and ``b_...``."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns)), side)
    return pairs


def _named(pairs: DataFrame) -> DataFrame:
    """The nodes that stored pairs name, as a table that is broadcast if it is small."""
    return small_or_shuffled(stored(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "named-nodes"))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ids are listed as ``_doc``."""
    return docs.join(small_or_shuffled(stored(ids, "compared-documents")), F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi")


@dataclass
class Corpus:
    """Everything needed to compare sets: documents, the first document of each node, and the nodes' marks."""

    docs: DataFrame
    nodes: DataFrame
    sets: DataFrame
    common: np.ndarray
    n: int
    percent: int

    def likely(self, pairs: DataFrame) -> DataFrame:
        """The pairs that can be similar: ``a, b`` and ``bound``, the most their similarity can be.

        Profiles rule out most pairs and 16-bit marks of the tokens nearly all
        others.  What two sets share shows in their marks, but for tokens of one
        set that have the same mark, and those are counted in.
        """
        sizes = F.col("a_size") + F.col("b_size")

        def possible(both: DataFrame, most: Column) -> DataFrame:
            return both.withColumn("most", most).where(100 * F.col("most") >= self.percent * (sizes - F.col("most")))

        near = stored(possible(_both(pairs, self.sets, "size", "profile"), _most_shared("a_profile", "b_profile"))
                      .select("a", "b"), "near-pairs")
        doubled = F.least(*(F.col(f"{side}_size") - F.size(f"{side}_marks") for side in "ab"))
        marked = self.sets.join(_named(near), "node", "left_semi")
        likely = possible(_both(near, marked, "size", "marks"), F.size(F.array_intersect("a_marks", "b_marks")) + doubled)
        return stored(likely.select("a", "b", (F.col("most") / (sizes - F.col("most"))).alias("bound")), "likely-pairs")

    def linked(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` whose whole sets are similar enough; only the sets they name are built and moved."""
        pairs = stored(pairs.select("a", "b"), "compared-pairs")
        named = self.nodes.join(_named(pairs), "node", "left_semi").select(F.col("first_doc").alias("_doc")).distinct()
        whole = _whole_sets(texts_of(self.docs, named), self.common, self.n)
        both = F.size(F.array_intersect("a_tokens", "b_tokens")).cast("long")
        return stored(
            _both(pairs, stored(whole, "whole-sets"), "size", "tokens").withColumn("both", both)
            .where(100 * F.col("both") >= self.percent * (F.col("a_size") + F.col("b_size") - F.col("both"))).select("a", "b"), "links")


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs that links do not join yet, with their components ``a_root`` and ``b_root``."""
    roots = stored(components(links), "components")
    for side in "ab":
        root = roots.select(F.col("node").alias(side), F.col("root").alias("_root"))
        pairs = pairs.join(root, side, "left").withColumn(f"{side}_root", F.coalesce("_root", side)).drop("_root")
    return pairs.where("a_root <> b_root")


def _pair(x: str, y: str) -> list[Column]:
    return [F.greatest(x, y).alias("a"), F.least(x, y).alias("b")]


def _blocks(lists: DataFrame, links: DataFrame) -> DataFrame:
    """Nodes that meet in a list, in blocks to compare with each other: ``head, i, j, own, node, root``.

    Lists are told apart by their heads.  Lists whose nodes all lie in one
    component are done.  The nodes of a long list are dealt over blocks, and
    each two blocks are a task of their own.
    """
    roots = stored(components(links), "components")
    placed = stored(lists.select("head", "node").distinct().join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")
    several = placed.groupBy("head").agg(F.min("root").alias("_low"), F.max("root").alias("_high"), F.count(F.lit(1)).alias("_n"))
    several = several.where("_low < _high").select("head", F.ceil(F.col("_n") / BLOCK_NODES).cast("int").alias("_blocks"))
    dealt = placed.join(several, "head").withColumn("own", F.pmod(F.xxhash64("node"), "_blocks").cast("int"))
    return dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        "head", F.least("own", "_other").alias("i"), F.greatest("own", "_other").alias("j"), "own", "node", "root")


def cells(marks: np.ndarray) -> bytes:
    """A bitmap of the cells that marks fall into, at least four times as many cells as marks up to ``MOST_CELLS``."""
    n = min(max(1 << (4 * len(marks)).bit_length(), 8), MOST_CELLS)
    filled = np.zeros(n, bool)
    filled[marks & (n - 1)] = True
    return np.packbits(filled).tobytes()


def similar_cells(bitmaps: list[bytes], size: np.ndarray, percent: int) -> np.ndarray:
    """Whether each two sets can be similar, judged by the cells that both occupy.

    What two sets share falls into these cells, one element in each, and for
    the rest neither set can share more elements than it has beyond one for each cell.
    Of two bitmaps the larger is folded to the size of the smaller, so a short
    text among long ones does not blur how those compare with each other.
    """
    length = np.array([len(b) for b in bitmaps])
    possible = np.zeros((len(bitmaps), len(bitmaps)), bool)
    of_length = {int(n): np.flatnonzero(length == n) for n in np.unique(length)}
    filled = {n: np.unpackbits(np.frombuffer(b"".join(bitmaps[i] for i in at), np.uint8)).reshape(len(at), -1) for n, at in of_length.items()}
    for n, few in of_length.items():
        own = filled[n].astype(np.float32)
        for m in (m for m in of_length if m >= n):
            many, other = of_length[m], filled[m].reshape(len(of_length[m]), -1, 8 * n).any(axis=1).astype(np.float32)
            beyond = np.minimum((size[few] - own.sum(axis=1))[:, None], size[many] - other.sum(axis=1))
            most = own @ other.T + beyond
            near = 100 * most >= percent * (size[few][:, None] + size[many] - most)
            possible[np.ix_(few, many)] = near
            possible[np.ix_(many, few)] = near.T
    return possible


def _across(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes ``a, b`` that meet in a list, lie in different components and can be similar."""

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        _, i, j = rows[0][0]
        own, node, root, size = np.array([r[1:-1] for r in rows], np.int64).T
        pairs = (root != root[:, None]) & (node > node[:, None])
        if i != j:
            pairs &= own != own[:, None]
        if pairs.any():
            pairs &= similar_cells([r[-1] for r in rows], size, percent)
        less, more = np.nonzero(pairs)
        return pa.record_batch({"a": pa.array(node[more]), "b": pa.array(node[less])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("own", "node", "root", "size", "cells"))
            for row in zip(zip(*(batch.column(name).to_pylist() for name in keys), strict=True), *columns, strict=True):
                if held and row[0] != held[0][0]:
                    yield compare(held)
                    held = []
                held.append(row)
        if held:
            yield compare(held)

    keys = ("head", "i", "j")
    return blocks.join(sets.select("node", "size", "cells"), "node").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Near-duplicate components: ``doc_id, n_shingles, component_id``, one row per document.

    ``component_id`` is the smallest id reachable over links.  Texts without
    words, null ones included, have no n-grams and link with nothing.  Rows
    that repeat an id are compared by their own texts.  A component without
    any id has a null ``component_id``.  Only ``doc_id`` and ``text`` are read.
    """
    return _placed_texts(docs, n, percent).drop("text_hash")


def _placed_texts(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``near_duplicates`` with the ``text_hash`` of each row."""
    small_batches(docs.sparkSession)
    common = commonness(ngram_counts(docs, n))
    documents = stored(_prefixes(docs, common, n, percent), "ngram-prefixes")
    nodes = documents.where("size > 0").groupBy("node", "size", "prefix_hash").agg(F.min("doc_id").alias("first_doc"))
    groups = nodes.groupBy("size", "prefix_hash").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("members"))
    grouped = stored(nodes.join(groups, ["size", "prefix_hash"]), "ngram-groups")

    leaders = stored(grouped.where("node = leader").select(F.col("node").alias("_node"), "first_doc"), "leaders")
    entries = documents.join(
        small_or_shuffled(leaders, leaders.select("_node").union(leaders.select("first_doc"))), (F.col("node") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("first_doc"))
    ).select(F.explode("prefix").alias("token"), F.col("node").alias("leader"))
    of_token = Window.partitionBy("token")
    lists = stored(
        entries.select("token", "leader", F.min("leader").over(of_token).alias("head"),
                       F.max("leader").over(of_token).alias("_last"))
        .where("head < _last").drop("_last"), "shared-ngrams")

    involved = lists.select("leader").union(grouped.where("members > 1").select("leader")).distinct()
    members = stored(grouped.join(involved, "leader", "left_semi"), "compared-nodes")
    sets = stored(_sets(texts_of(docs, members.select(F.col("first_doc").alias("_doc")).distinct()), common, n), "ngram-sets")
    corpus = Corpus(docs, members, sets, common, n, percent)

    pairs = lists.where("leader <> head").select(*_pair("leader", "head")).union(
        members.where("node <> leader").select(*_pair("node", "leader"))).distinct()
    links = corpus.linked(corpus.likely(pairs))
    # Nodes of one group are in the lists of their leader, and the group is a list itself.
    met = lists.select("head", "leader").distinct().join(members.select("leader", "node"), "leader").select("head", "node").union(
        members.where("members > 1").select("leader", "node"))
    likely = corpus.likely(stored(_across(_blocks(met, links), sets, percent), "pairs-across"))
    # One link joins two components, so the likeliest pair of each two goes first and spares the others.
    best = _apart(likely, links).groupBy(F.least("a_root", "b_root"), F.greatest("a_root", "b_root")).agg(
        F.max_by(F.struct("a", "b"), F.struct("bound", "a", "b")).alias("pair")).select("pair.*")
    links = links.union(corpus.linked(best))
    links = links.union(corpus.linked(_apart(likely, links)))

    roots = stored(components(links), "components").withColumnRenamed("root", "_root")
    found = documents.select("doc_id", "text_hash", "size", "node").join(roots, "node", "left")
    first = (
        grouped.join(roots, "node", "left").groupBy(F.coalesce("_root", "node").alias("_root"))
        .agg(F.min("first_doc").alias("component_id"))
    )
    return (
        found.withColumn("_root", F.coalesce("_root", "node")).join(first, "_root", "left")
        .select("doc_id", F.col("size").alias("n_shingles"),
                F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_hash")
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id, with all columns."""
    dropped = _placed_texts(docs, WORDS, PERCENT).where("NOT doc_id <=> component_id").select("doc_id", "text_hash").distinct()
    return without_rows(docs, stored(dropped, "near-copies"))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The component of near-duplicate texts that every document belongs to."""
    return near_duplicates(read_table(spark, base_dir, "documents"))

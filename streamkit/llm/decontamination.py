"""Training documents that hold passages of benchmark items, also edited ones.

All n-grams of the items are the seeds, common ones too, so a copy is found as
long as one of them is left in it.  An item shorter than an n-gram is one seed as
a whole, so it is found where all of it stands.  Where a document holds a seed, the passage
around it is aligned with the item by the Smith-Waterman method on words, which
tolerates replaced, added and missing words.  Passages that hold too few of the
item's words for the least similarity are not aligned.

The benchmark goes to the documents and not the other way round, in blocks of
items whose size is bounded, so the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.hashing import PLAIN, hashed_texts, mixed, sequences
from streamkit.llm.sized import without_rows
from streamkit.session import stored
from streamkit.sources.tables import read_table

SEED_WORDS = 4
# Share of the best possible alignment score from which a passage counts as a copy.
LEAST_SIMILARITY = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
ITEMS_PER_BLOCK = 20_000
# Alignments computed together.
TOGETHER = 512
# Seeds found, and words of items and passages, that are looked at together.
HITS, COMPARED_WORDS = 1 << 18, 1 << 20
MARK_BITS = 23
FILTER_BITS = 20


@dataclass
class Items:
    """Words of a block of items, and their seeds: sorted hashes with the item and word each stands for."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    def __post_init__(self) -> None:
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.sizes = np.unique(np.minimum(self.lengths[self.lengths > 0], SEED_WORDS)).tolist()
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.seeds & np.uint64((1 << FILTER_BITS) - 1)] = True

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in a text whose n-gram is a seed, and the range of rows that have this seed."""
        at = np.flatnonzero(self.known[grams & np.uint64((1 << FILTER_BITS) - 1)])
        first, last = (np.searchsorted(self.seeds, grams[at], side=side) for side in ("left", "right"))
        found = first < last
        return at[found], first[found], last[found]


def read_items(benchmark: DataFrame) -> Iterator[Items]:
    """The items with words, in blocks of at most ``ITEMS_PER_BLOCK``."""
    rows = benchmark.select("item_id", "text").where("text is not null").toLocalIterator()
    block: list = []
    for row in rows:
        block.append(row)
        if len(block) == ITEMS_PER_BLOCK:
            yield _block(block)
            block = []
    if block:
        yield _block(block)


def _block(rows: list) -> Items:
    words, seeds, item, place = [], [], [], []
    for first, hashes, bounds in hashed_texts(pa.array([r["text"] for r in rows], pa.string()), PLAIN, characters=True):
        for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), first):
            own = hashes[start:end]
            words.append(own)
            grams = sequences(own, min(SEED_WORDS, max(len(own), 1)))
            seeds.append(grams)
            item.append(np.full(len(grams), i))
            place.append(np.arange(len(grams)))
    flat = [np.concatenate(x) for x in (seeds, item, place)]
    order = np.argsort(flat[0], kind="stable")
    return Items([r["item_id"] for r in rows], words, *(x[order] for x in flat))


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage: share of a perfect score, and where it ends."""
    most_a, most_b = max(map(len, items)), max(map(len, passages))
    a, b = np.zeros((len(items), most_a), np.uint64), np.ones((len(items), most_b), np.uint64)
    for i, (x, y) in enumerate(zip(items, passages, strict=True)):
        a[i, :len(x)], b[i, :len(y)] = x, y
    row = np.zeros((len(items), most_b + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    slope = np.arange(most_b + 1, dtype=np.int32) * -GAP
    for i in range(most_a):
        paired = row[:, :-1] + np.where(b == a[:, i:i + 1], MATCH, MISMATCH)
        row[:, 1:] = np.maximum(np.maximum(paired, row[:, 1:] + GAP), 0)
        row = np.maximum.accumulate(row + slope, axis=1) - slope
        at = row.argmax(axis=1)
        top = row[np.arange(len(items)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
    return best / (MATCH * np.array([len(x) for x in items])), end


def _slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut rows into slices whose sizes add up to about ``most``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
        yield slice(start, end)


def _candidates(words: np.ndarray, bounds: np.ndarray, items: Items) -> Iterator[np.ndarray]:
    """Distinct ``(text, item, passage start, passage end)`` around the seeds found, some at a time."""
    for size in items.sizes:
        at, first, last = items.hits(sequences(words, size))
        row = np.searchsorted(bounds, at, side="right") - 1
        inside = at + size <= bounds[row + 1]
        at, row, first, times = at[inside], row[inside], first[inside], (last - first)[inside]
        for part in _slices(times, HITS):
            n = times[part]
            seed = np.arange(n.sum()) + np.repeat(first[part] - np.cumsum(n) + n, n)
            item, text = items.item[seed], np.repeat(row[part], n)
            length = items.lengths[item]
            # Starts are rounded, so that the seeds of one copy give one or two passages and not one each.
            slack = length // 4 + SEED_WORDS
            start = (np.repeat(at[part], n) - items.place[seed]) // slack * slack
            yield np.unique(np.stack([text, item, np.maximum(start - slack, bounds[text]),
                                      np.minimum(start + length + 2 * slack, bounds[text + 1])], axis=1), axis=0)


def _most_similar(pairs: np.ndarray, words: np.ndarray, items: Items) -> np.ndarray:
    """An upper bound of each candidate's similarity: the share of the item's words that its passage holds."""
    marks, share = np.zeros(1 << MARK_BITS, bool), np.zeros(len(pairs))

    def marked(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pair = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        return pair, (mixed(np.concatenate(texts) + mixed(pair.astype(np.uint64))) >> np.uint64(64 - MARK_BITS)).astype(np.int64)

    for part in _slices(items.lengths[pairs[:, 1]] + pairs[:, 3] - pairs[:, 2], COMPARED_WORDS) if len(pairs) else ():
        _, held = marked([words[a:b] for a, b in pairs[part, 2:]])
        pair, own = marked([items.words[i] for i in pairs[part, 1]])
        marks[held] = True
        share[part] = np.bincount(pair[marks[own]], minlength=part.stop - part.start) / items.lengths[pairs[part, 1]]
        marks[held] = False
    return share


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``doc_id, item_id, similarity, end_word``.

    ``similarity`` is the best alignment's share of a perfect one, 1 for an
    exact copy, and ``end_word`` the number of the document's word, with
    punctuation read as space, at which it ends.  Each character of a script
    without spaces, such as Chinese, Japanese or Thai, is a word.  Null or empty
    texts and items match nothing.  A copy shares at least four words in a row
    with its item; items of fewer words are found as exact copies only, so an
    item of one word is found in every document with that word.  Repeated items
    are reported once each, and rows that repeat an id are searched by their own
    texts.
    """
    best = F.max_by(F.struct("similarity", "end_word"), F.struct("similarity", "end_word")).alias("best")
    return _found(docs, benchmark, least).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _found(docs: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    """Every alignment found, with the ``text_hash`` of its document."""
    schema = "doc_id long, text_hash long, item_id long, similarity double, end_word long"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    found = []
    for block in read_items(benchmark):
        def search(batches: Iterator[pa.RecordBatch], items: Items = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = list(zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist(), strict=True))
                for first, words, bounds in hashed_texts(batch.column("text"), PLAIN, characters=True):
                    for pairs in _candidates(words, bounds, items):
                        pairs, rows = pairs[_most_similar(pairs, words, items) >= least], []
                        for part in (pairs[i:i + TOGETHER] for i in range(0, len(pairs), TOGETHER)):
                            share, end = align([items.words[i] for i in part[:, 1]], [words[a:b] for a, b in part[:, 2:]])
                            rows += [(*ids[first + r], items.ids[i], float(s), int(a + e - bounds[r]))
                                     for (r, i, a, _), s, e in zip(part, share, end, strict=True) if s >= least]
                        if rows:
                            yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=RESULT)

        found.append(docs.mapInArrow(search, schema))
    if not found:
        return docs.sparkSession.createDataFrame([], schema)
    union = found[0]
    for more in found[1:]:
        union = union.union(more)
    return union


RESULT = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("end_word", pa.int64())])


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all columns."""
    dropped = _found(docs, benchmark, LEAST_SIMILARITY).select("doc_id", "text_hash").distinct()
    return without_rows(docs, stored(dropped, "contaminated"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how closely it is copied."""
    return contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))

"""Removal of long passages that an earlier document already holds, by recompression.

Recompression replaces runs of equal symbols and then pairs of symbols by new
symbols, round after round.  Whether two neighbours merge depends on their
names alone, and a symbol is named by a hash of the words it stands for, so
equal passages get equal symbols in their interior in every document, without
tasks having to agree on names.

A run of two and two rounds of pairs give symbols of at most 8 words whose
borders depend on at most 8 words on either side.  Every window of 50 words
therefore holds borders in its middle whose neighbouring symbols are the same
wherever the window occurs; the one with the smallest name anchors the window.
Every such window also holds the 16 words on either side of its anchor, so
anchors are shared only where these agree.  Spark joins documents on shared
anchors and verifies them in two steps:

* the block of all windows an anchor can have, which settles whole repeats with
  one row per anchor;
* single windows, only where no earlier document holds the same block.

Every grouping takes a minimum with a partial step, so a passage found in a
third of all documents costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.hashing import hashed_texts, mixed, sequences, spans
from streamkit.llm.sized import small_or_shuffled
from streamkit.session import stored
from streamkit.sources.tables import read_table

WINDOW = 50
# Words on either side of a border that decide the border and its two symbols.
MARGIN = 16
PAIR_ROUNDS = 2


def symbol_starts(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Recompress all texts at once; return the positions where their final symbols start."""
    starts = np.arange(len(words))
    first = np.zeros(len(words) + 1, bool)
    first[bounds] = True
    for level in range(PAIR_ROUNDS + 1):
        names = spans(words, starts, np.append(starts[1:], len(words)))
        joined = ~first[starts[1:]]
        if level == 0:
            equal = np.concatenate([[False], (names[1:] == names[:-1]) & joined, [False]])
            merge = equal[1:-1] & ~equal[:-2] & ~equal[2:]
        else:
            right = (mixed(names + np.uint64(level)) & np.uint64(1)).astype(bool)
            merge = ~right[:-1] & right[1:] & joined
        starts = starts[np.concatenate([[True], ~merge])] if len(starts) else starts
    return starts


def anchors(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows' starts and the anchor position of each."""
    counts = np.diff(bounds)
    windows = np.maximum(counts - WINDOW + 1, 0)
    starts = np.arange(windows.sum()) + np.repeat(bounds[:-1] - np.cumsum(windows) + windows, windows)
    names = np.full(len(words), np.iinfo(np.uint64).max)
    if not len(starts):
        return starts, starts
    symbols = symbol_starts(words, bounds)
    ends = np.append(symbols[1:], len(words))
    names[symbols[1:]] = spans(words, symbols[:-1], ends[1:])
    names[symbols[1:]] = mixed(names[symbols[1:]] ^ (ends[1:] - symbols[1:]).astype(np.uint64)) >> np.uint64(1)
    middle = np.lib.stride_tricks.sliding_window_view(names, WINDOW - 2 * MARGIN + 1)
    return starts, starts + MARGIN + middle[starts + MARGIN].argmin(axis=1)


def blocks(words: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the words that windows with an anchor ``at`` these positions can cover."""
    row = np.searchsorted(bounds, at, side="right") - 1
    start = np.maximum(at - WINDOW + MARGIN, bounds[row])
    end = np.minimum(at + WINDOW - MARGIN, bounds[row + 1])
    return start, end, mixed(spans(words, start, end) + (at - start).astype(np.uint64))


def _row_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hashes ^ mixed(rows.astype(np.uint64) + np.uint64(1))


def _given(lists: pa.Array) -> np.ndarray:
    """Hashes listed for each row of a batch, told apart by row."""
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return _row_keys(rows, lists.flatten().to_numpy().view(np.uint64))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, bounds in hashed_texts(batch.column("text")):
            at = np.unique(anchors(words, bounds)[1])
            row = np.searchsorted(bounds, at, side="right") - 1
            block = blocks(words, bounds, at)[2]
            once = np.unique(_row_keys(row, block), return_index=True)[1]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(first, len(bounds) - 1).take(pa.array(row[once])),
                "anchor": pa.array(spans(words, at[once] - MARGIN, at[once] + MARGIN).view(np.int64)), "block": pa.array(block[once].view(np.int64))})


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows whose anchor lies in one of the blocks listed in ``open``."""
    for batch in batches:
        for first, words, bounds in hashed_texts(batch.column("text")):
            wanted = _given(pa.concat_arrays([batch.column("open").slice(first, len(bounds) - 1)]))
            starts, chosen = anchors(words, bounds)
            row = np.searchsorted(bounds, chosen, side="right") - 1
            kept = np.isin(_row_keys(row, blocks(words, bounds, chosen)[2]), wanted)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(first, len(bounds) - 1).take(pa.array(row[kept])),
                "part": pa.array(sequences(words, WINDOW)[starts[kept]].view(np.int64))})


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed blocks and windows out of each text."""
    for batch in batches:
        for first, words, bounds in hashed_texts(batch.column("text")):
            part = batch.slice(first, len(bounds) - 1)
            removed = np.zeros(len(words) + 1, np.int64)
            listed = _given(pa.concat_arrays([part.column("parts")]))
            if len(listed):
                starts, chosen = anchors(words, bounds)
                row = np.searchsorted(bounds, chosen, side="right") - 1
                start, end, block = blocks(words, bounds, chosen)
                hit = np.isin(_row_keys(row, block), listed)
                np.add.at(removed, start[hit], 1)
                np.add.at(removed, end[hit], -1)
                hit = np.isin(_row_keys(row, sequences(words, WINDOW)[starts]), listed)
                np.add.at(removed, starts[hit], 1)
                np.add.at(removed, starts[hit] + WINDOW, -1)
            gone = np.cumsum(removed)[:-1] > 0
            texts = []
            for text, start, end in zip(part.column("text").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                own = (text or "").encode().split()
                if gone[start:end].any():
                    own = [w for w, out in zip(own, gone[start:end].tolist(), strict=True) if not out]
                texts.append(b" ".join(own).decode())
            total = np.concatenate([[0], np.cumsum(gone)])
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_words": pa.array(np.diff(bounds)),
                "n_removed": pa.array(total[bounds[1:]] - total[bounds[:-1]]), "text": pa.array(texts, pa.string())})


def repeated_parts(docs: DataFrame) -> DataFrame:
    """``doc_id, part``: hashes of the blocks and windows of each document that an earlier one holds."""
    found = stored(docs.where("doc_id is not null").mapInArrow(_anchor_rows, "doc_id long, anchor long, block long"),
                   "anchors")
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    shared = stored(found.join(shared.select("anchor"), "anchor", "left_semi").drop("anchor"), "shared-anchors")
    firsts = stored(shared.groupBy("block").agg(F.min("doc_id").alias("first")), "blocks")
    whole = shared.join(firsts, "block").where("doc_id > first").select("doc_id", F.col("block").alias("part"))
    still_open = stored(firsts.groupBy(F.col("first").alias("doc_id")).agg(F.collect_list("block").alias("open")), "open-blocks")
    texts = docs.join(small_or_shuffled(still_open, firsts), "doc_id").select("doc_id", "text", "open")
    windows = stored(texts.mapInArrow(_window_rows, "doc_id long, part long"), "windows")
    earliest = windows.groupBy("part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = windows.join(earliest, "part").where("doc_id > first").select("doc_id", "part")
    return whole.union(single)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut passages an earlier document holds: ``doc_id, n_words, n_removed, text``.

    A word goes if it lies in 50 consecutive words that also occur in a
    document with a smaller id, judged on the texts as given.  ``text`` holds
    the kept words joined by single spaces.  Null and shorter texts have
    nothing to remove.  Documents without an id neither lose words nor make
    others lose them; rows that repeat an id are cut alike.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = stored(
        repeated_parts(docs).groupBy("doc_id").agg(F.collect_set("part").alias("parts")), "repeated-parts")
    ids = stored(parts.select("doc_id"), "repeating-documents")
    none = F.array().cast("array<long>").alias("parts")
    joined = (
        docs.join(small_or_shuffled(ids), "doc_id", "left_semi").join(parts, "doc_id")
        .union(docs.join(small_or_shuffled(ids), "doc_id", "left_anti").select("*", none))
    )
    return joined.mapInArrow(_cleaned, "doc_id long, n_words long, n_removed long, text string")


def repeated_passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words every document loses to earlier documents, and the SHA-256 of what it keeps."""
    return without_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))

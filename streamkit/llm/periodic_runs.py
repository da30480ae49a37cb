"""Runs of words that repeat with a period, found with a dictionary of basic factors.

The basic factors of a text are its word sequences of 1, 2, 4, 8 ... words.
Equal factors have equal names, and the names of one length come from pairs of
names of the length before.  Where a factor returns within twice its length,
the distance is a possible period, and positions with the same distance to
their successor, one after the other, form a progression that spans a run.

A run of at least twice its period shows this at every factor length from the
period up, always with its smallest period and from its first word on.  Each
period is therefore taken from the shortest such factors only, which leaves no
duplicates.  Factors that occur once in their text lie in no run, so longer
lengths look at ever fewer positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.llm.hashing import hashed_texts, text_chunks

# A run is at least this many times its period long, and at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def _progressions(at: np.ndarray, names: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last position of each progression of successors, and its distance.

    ``at`` holds positions in ascending order, ``names`` and ``row`` the factor
    of ``size`` words there and its text.
    """
    order = np.argsort(names, kind="stable")
    follows = (names[order[1:]] == names[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    distance = np.zeros(len(at), np.int64)
    distance[order[:-1][follows]] = (at[order[1:]] - at[order[:-1]])[follows]
    near = np.flatnonzero((2 * distance > size) & (distance <= size))
    breaks = np.ones(len(near) + 1, bool)
    breaks[1:-1] = (np.diff(at[near]) != 1) | (np.diff(distance[near]) != 0)
    edges = np.flatnonzero(breaks)
    return at[near[edges[:-1]]], at[near[edges[1:] - 1]], distance[near[edges[:-1]]]


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in the texts ``words[bounds[i]:bounds[i + 1]]``, in order."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    names = np.unique(words, return_inverse=True)[1]
    at, size, found = np.arange(len(words)), 1, [(np.zeros(0, np.int64),) * 3]
    longest = int(np.diff(bounds).max(initial=0))
    while len(at):
        first, last, period = _progressions(at, names[at], row[at], size)
        length = last - first + period + size
        long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append((first[long], length[long], period[long]))
        # A period above this size has factors of twice the size in its run.
        if LEAST_REPEATS * (size + 1) > longest:
            break
        # Only factors that occur again in the same text can be part of a longer one that does.
        _, which, times = np.unique(names[at] * len(bounds) + row[at], return_inverse=True, return_counts=True)
        at = at[times[which] > 1]
        again = np.zeros(len(words) + size, bool)
        again[at] = True
        at = at[again[at + size] & (at + 2 * size <= bounds[1:][row[at]])]
        longer = np.zeros(len(words), np.int64)
        longer[at] = np.unique(names[at] * len(words) + names[at + size], return_inverse=True)[1]
        names, size = longer, 2 * size
    start, length, period = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, at in text_chunks(batch.column("text")):
            part = batch.slice(first, len(at) - 1)
            (_, words, bounds), = hashed_texts(part.column("text"))
            start, length, period = periodic_runs(words, bounds)
            repeats = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeats, start + period, 1)
            np.add.at(repeats, start + length, -1)
            kept = np.cumsum(repeats)[:-1] == 0
            texts = []
            for text, a, b in zip(part.column("text").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                own = (text or "").encode().split()
                if not kept[a:b].all():
                    own = [word for word, stays in zip(own, kept[a:b].tolist(), strict=True) if stays]
                texts.append(b" ".join(own).decode())
            edges = np.searchsorted(start, bounds)
            own_start = start - np.repeat(bounds[:-1], np.diff(edges))
            runs = pa.StructArray.from_arrays([pa.array(own_start), pa.array(length), pa.array(period)], fields=list(RUN))
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_words": pa.array(np.diff(bounds)),
                "runs": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs), "text": pa.array(texts, pa.string())})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find periodic runs and keep one period of each: ``doc_id, n_words, runs, text``, one row per document.

    A run is a stretch of words in which words one period apart are equal, and
    which no neighbouring word extends.  It counts when it has at least six
    words and four times its smallest period.  ``runs`` lists ``start`` (the first
    word's number, from 0), ``length`` and ``period`` by start.  ``text`` holds the
    words that no run repeats, joined by single spaces.

    Null and empty texts have no words and no runs.  Rows that repeat an id, and
    rows without one, are treated on their own.  Only ``doc_id`` and ``text`` are
    read.  Nothing is shuffled, and memory holds one text beside a small batch.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_collapse, SCHEMA)


def run_digests(runs: DataFrame) -> DataFrame:
    """One row per document of ``collapse_runs``: its longest run, and digests of all runs and of the text left.

    Of equally long runs the first one counts, then the one with the smaller period.
    """
    longest = F.element_at(F.array_sort("runs", lambda x, y: F.when(x["length"] > y["length"], -1).when(
        x["length"] < y["length"], 1).when(x["start"] != y["start"], F.signum(x["start"] - y["start"]).cast("int"))
        .otherwise(F.signum(x["period"] - y["period"]).cast("int"))), 1)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    told = runs.select("doc_id", "n_words", "text", F.size("runs").cast("long").alias("n_runs"), listed.alias("_listed"),
                       F.when(F.size("runs") > 0, longest).alias("_run"))
    return told.select(
        "doc_id", "n_runs", "_run.start", "_run.length", "_run.period",
        F.expr("_run.length * 1000 div _run.period").alias("exponent_milli"),
        F.sha2("_listed", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"), "n_words")

"""A toxicity classifier that compares compression lengths.

Words are first coded so that only their beginnings can match.  Two zstandard
dictionaries are trained, one on toxic and one on ordinary text.  A window that
holds toxic wording compresses better with the toxic dictionary.  It consists
of the segments that are common in toxic texts and rare in the others; the
ordinary one holds the longest parts of those segments that ordinary text uses
as well, so ordinary windows compress to about the same length with both.
Thresholds on the bytes saved in the best window and in the whole text are
calibrated on labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm import gam
from streamkit.llm.hashing import mixed
from streamkit.llm.learning import held_out, learning_rows
from streamkit.sources.tables import read_table

# Dictionaries and thresholds are learned from at most this many labelled documents.
MOST_LABELLED = 4_000
THRESHOLD = 0.7
# Lengths of the byte sequences that are compared; one has to follow so many different contexts to count.
GRAMS = (5, 8)
LEAST_USES = 6
DICTIONARY_BYTES = 4096
MOST_SEGMENTS = 300
WINDOW = 500
OVERLAP = 16
# Both dictionaries end with this mark and every window starts with it, so both pay for a first match.
MARK = bytes(range(1, 9))


def coded(text: str | None) -> bytes:
    """Lower-case text with single spaces, also at both ends, each byte replaced by a hash of its word up to there.

    Equal beginnings of words stay equal.  A syllable inside a word matches
    none in other words, so common syllables do not hide telling words.
    """
    data = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-8", "replace"), np.uint8)
    at, space = np.arange(len(data)), data == ord(" ")
    start = np.maximum.accumulate(np.where(space, at, 0))
    terms = mixed(data.astype(np.uint64) << np.uint64(32) | (at - start).astype(np.uint64))
    terms[space] = 0
    sums = np.cumsum(terms, dtype=np.uint64)
    # Codes lie above the space and the bytes of the mark.
    codes = (mixed(sums - sums[start]) % np.uint64(223) + np.uint64(33)).astype(np.uint8)
    codes[space] = ord(" ")
    return codes.tobytes()


def _grams(data: bytes, size: int) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = max(len(codes) - size + 1, 0)
    return sum((codes[i:i + n] << np.uint64(8 * i) for i in range(size)), np.zeros(n, np.uint64))


def _uses(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte sequences of this size, and after how many different contexts each occurs.

    Copies of a text repeat its contexts too, so they add nothing.  Sequences
    are sorted in parts, by their last byte, which keeps the sorts small.
    """
    ends = np.cumsum([0, *(max(len(text) - size - 7, 0) for text in texts)])
    sequences, contexts = np.empty(ends[-1], np.uint64), np.empty(ends[-1], np.uint64)
    for text, start, end in zip(texts, ends[:-1], ends[1:], strict=True):
        sequences[start:end] = _grams(text, size)[8:]
        contexts[start:end] = _grams(text, 8)[:end - start]
    part = (sequences >> np.uint64(8 * size - 6)).astype(np.uint8)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for number in np.unique(part):
        some = sequences[part == number]
        once = np.unique(mixed(some) ^ contexts[part == number], return_index=True)[1]
        found.append(np.unique(some[once], return_counts=True))
    grams, counts = zip(*found, strict=True)
    return np.concatenate(grams), np.concatenate(counts)


def _telling(own: list[bytes], others: list[bytes], size: int) -> np.ndarray:
    """The byte sequences of this size, within a word, that are common in own texts and rare in the others."""
    grams, counts = _uses(own, size)
    grams, counts = grams[counts >= LEAST_USES], counts[counts >= LEAST_USES]
    other, found = _uses(others, size)
    if len(other):
        at = np.minimum(np.searchsorted(other, grams), len(other) - 1)
        found = np.where(other[at] == grams, found[at], 0)
    else:
        found = np.zeros(len(grams))
    inside = np.array([grams >> np.uint64(8 * i) & np.uint64(255) for i in range(1, size - 1)])
    in_word = ~(inside == ord(" ")).any(axis=0)
    return grams[in_word & (counts / max(len(own), 1) > 20 * (found + 0.5) / (len(others) + 1))]


def toxic_segments(own: list[bytes], others: list[bytes]) -> list[bytes]:
    """The stretches of words that tell ``own`` texts from ``others``, the commonest first."""
    telling = {size: _telling(own, others, size) for size in GRAMS}
    segments: Counter[bytes] = Counter()
    for text in own:
        kept = np.zeros(len(text), bool)
        for size, grams in telling.items():
            hits = np.flatnonzero(np.isin(_grams(text, size), grams))
            for i in range(size):
                kept[hits + i] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
        pieces = (text[a:b].replace(b" ", b" \0 ").split(b"\0") for a, b in edges.reshape(-1, 2).tolist())
        segments.update({word for words in pieces for word in words if len(word) >= GRAMS[0]})
    return [segment for segment, _ in sorted(segments.items(), key=lambda s: (-s[1], s[0]))]


def ordinary_parts(segments: list[bytes], texts: list[bytes]) -> list[bytes]:
    """The longest parts of toxic segments that ordinary text uses too, about once in fifty documents."""
    everything, parts, usual = b"\0".join(texts), {}, max(1, len(texts) // 50)
    for segment in segments:
        end = 0
        for start in range(len(segment) - GRAMS[0] + 1):
            stop = max(end, start + GRAMS[0] - 1)
            while stop < len(segment) and everything.count(segment[start:stop + 1]) >= usual:
                stop += 1
            if stop > end and stop - start >= GRAMS[0]:
                parts[segment[start:stop]] = None
                end = stop
    return list(parts)


def dictionary(segments: list[bytes]) -> bytes:
    """As many segments as fit, the first ones last, where references to them are shortest."""
    chosen, size = [], 0
    for segment in segments:
        if size + len(segment) + 1 > DICTIONARY_BYTES - len(MARK):
            break
        if not any(segment in other for other in chosen):
            chosen.append(segment)
            size += len(segment) + 1
    return b"\0".join(reversed(chosen)).rjust(DICTIONARY_BYTES - len(MARK), b"\0") + MARK


class Savings:
    """Bytes that the toxic dictionary saves against the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        settings = zstandard.ZstdCompressionParameters(
            window_log=13, hash_log=12, chain_log=12, search_log=3, min_match=GRAMS[0], target_length=8,
            strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, write_checksum=0, write_dict_id=0)
        self.compressors = []
        for content in (ordinary, toxic):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=held, compression_params=settings))

    def of(self, text: str | None) -> tuple[float, float, float]:
        """The most bytes saved in a window, and the bytes saved in all, as a sum and for each window."""
        data, best, total, n = coded(text), 0, 0, 0
        for at in range(0, len(data), WINDOW):
            window = MARK + data[at:at + WINDOW + OVERLAP]
            ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
            best, total, n = max(best, ordinary - toxic), total + max(ordinary - toxic, 0), n + 1
        return best, total, total / n


@dataclass
class Toxicity:
    """Both dictionaries, and the thresholds that turn saved bytes into a score."""

    toxic: bytes
    ordinary: bytes
    thresholds: gam.Additive


def fit(texts: list[str | None], labels: np.ndarray) -> Toxicity:
    """Train dictionaries and thresholds; thresholds come from texts that their dictionary did not see."""
    clean = [coded(t) for t in texts]

    def trained(rows: np.ndarray) -> tuple[bytes, bytes]:
        toxic, ordinary = ([clean[i] for i in np.flatnonzero(rows & (labels == k))] for k in (1, 0))
        segments = toxic_segments(toxic, ordinary)[:MOST_SEGMENTS]
        return dictionary(segments), dictionary(ordinary_parts(segments, ordinary))

    half = np.arange(len(texts)) % 2 == 0
    saved = np.zeros((len(texts), 3))
    for seen in (half, ~half):
        savings = Savings(*trained(seen))
        for i in np.flatnonzero(~seen):
            saved[i] = savings.of(texts[i])
    return Toxicity(*trained(np.ones(len(texts), bool)), gam.fit(saved, labels.astype(float)))


def train_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> Toxicity:
    """Learn ``labels.toxic`` from a bounded sample of labelled documents that are not held out."""
    rows = learning_rows(docs, labels, "toxic", most_labelled).toPandas()
    rows = rows.sort_values(["label", "text"], na_position="first")
    return fit(rows["text"].tolist(), rows["label"].to_numpy(np.int64))


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """``doc_id, score`` of whole texts, 0 to 1; null and empty texts are scored alike."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = Savings(model.toxic, model.ordinary)
        for batch in batches:
            saved = np.array([savings.of(t) for t in batch.column("text").to_pylist()]).reshape(-1, 3)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": model.thresholds.score(saved)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's toxicity and say which labels were held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    scores = score_toxicity(docs, train_toxicity(docs, read_table(spark, base_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

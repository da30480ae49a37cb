"""A quality classifier on the make-up of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm import gam
from streamkit.llm.hashing import hashed_texts, sequences
from streamkit.llm.learning import held_out, learning_rows
from streamkit.sources.tables import read_table

# The model learns from at most this many labelled documents; their features fit in a few megabytes.
MOST_LABELLED = 20_000
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?'\"()-", "break": b"\n\r",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~!", "space": b" \t\v\f", "other": bytes(range(128, 256)),
}
FEATURES = len(CLASSES) + 5
KIND = np.zeros(256, np.uint8)
for number, members in enumerate(CLASSES.values(), 1):
    KIND[list(members)] = number


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of byte classes, length, word length, and how much the text repeats itself."""
    rows = []
    for first, words, bounds in hashed_texts(texts):
        threes = sequences(words, 3)
        same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])
        for i, text in enumerate(texts.slice(first, len(bounds) - 1).to_pylist()):
            data = np.frombuffer((text or "").encode(), np.uint8)
            start, end = bounds[i], bounds[i + 1]
            n = max(end - start, 1)
            kinds = np.bincount(KIND[data], minlength=len(CLASSES) + 1)[1:] / max(len(data), 1)
            phrases = threes[start:max(end - 2, start)]
            rows.append((
                *kinds, np.log1p(end - start), len(data) / n, (same[max(end - 1, start)] - same[start]) / n,
                len(np.unique(words[start:end])) / n, len(np.unique(phrases)) / max(len(phrases), 1)))
    return np.array(rows, np.float64).reshape(-1, FEATURES)


def train_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> gam.Additive:
    """Learn ``labels.quality`` from a bounded sample of labelled documents that are not held out.

    Without such documents, every text scores one half.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column("text"))
            yield pa.record_batch({"label": batch.column("label"), "x": pa.array(list(x), pa.list_(pa.float64()))})

    rows = learning_rows(docs, labels, "quality", most_labelled).mapInArrow(measure, "label int, x array<double>").toPandas()
    x = np.array(rows["x"].tolist(), np.float64).reshape(-1, FEATURES)
    order = np.lexsort((*x.T, rows["label"])) if len(rows) else []
    return gam.fit(x[order], rows["label"].to_numpy(np.float64)[order])


def score_quality(docs: DataFrame, model: gam.Additive) -> DataFrame:
    """``doc_id, score`` of whole texts, 0 to 1; null and empty texts are scored alike."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": model.score(features(batch.column("text")))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score of at least one half, with all columns and in one pass."""
    model = train_quality(docs, labels)

    @F.pandas_udf("double")
    def score(text):
        import pandas as pd

        return pd.Series(model.score(features(pa.array(text, pa.string()))))

    return docs.where(score("text") >= 0.5)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality and say which labels were held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    scores = score_quality(docs, train_quality(docs, read_table(spark, base_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

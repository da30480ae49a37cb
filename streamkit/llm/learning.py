"""Labelled documents to learn from, and those held out for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids whose labels no model may see; null ids are not held out."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def learning_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents that are not held out.

    The rows are the first in the order of a hash of their ids, a fixed and
    even sample.  Its bound is also the size of the broadcast that finds them.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    )
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")

"""Joins against sets of document ids, small or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast of this many numbers takes tens of megabytes on each executor.
MOST_BROADCAST = 2_000_000


def small_or_shuffled(keys: DataFrame, numbers: DataFrame | None = None) -> DataFrame:
    """Mark a stored table for broadcast if it is counted to hold few numbers.

    ``numbers`` has a row for each number if ``keys`` gathers them in lists;
    otherwise the rows of ``keys`` are counted.  A larger table is returned as
    it is and joined by a shuffle, with the same result.
    """
    counted = keys if numbers is None else numbers
    return F.broadcast(keys) if counted.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else keys


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows named by ``dropped``, a stored table of ``doc_id, text_hash``.

    The hash is ``xxhash64`` of the text, so another text under the same id stays.
    """
    gone = small_or_shuffled(dropped, dropped.select("doc_id").union(dropped.select("text_hash")))
    same = docs["doc_id"].eqNullSafe(gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["text_hash"])
    return docs.join(gone, same, "left_anti")

"""Packing tokenised documents into fixed-size training sequences with minimum bin slack.

Documents are cut at multiples of the sequence size, so only their last
pieces leave room in a sequence.  Which lengths share a sequence is decided
on the histogram of piece lengths, which has one entry per length however
large the corpus is.  For the largest length left, a subset-sum over bitsets
finds the multiset of other lengths that comes closest to filling the
sequence; backtracking gives its counts, and the same filling is repeated
while the counts last.  Every piece then finds its sequence from its length
and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.llm.hashing import text_chunks
from streamkit.llm.word_ids import WordIds
from streamkit.session import small_batches, stored
from streamkit.sources.tables import read_table

CAPACITY = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Pieces of one length are ranked in this many separate groups, as one length may hold most pieces.
RANK_CELLS = 1024
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
PIECE = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")] + [("ids", pa.binary())])


def closest_fill(counts: dict[int, int], target: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is closest to ``target`` from below."""
    reachable, steps = 1, []
    within = (1 << (target + 1)) - 1
    for length in sorted((n for n in counts if n <= target), reverse=True):
        left, take = min(counts[length], target // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reachable))
            reachable |= (reachable << (length * take)) & within
            left -= take
            take *= 2
        if reachable >> target & 1:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def fillings(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Cover a histogram of lengths by sequences: ``(times used, {length: count})``."""
    left, plan = dict(histogram), []
    for largest in sorted(histogram, reverse=True):
        while left.get(largest):
            others = dict(left)
            others[largest] -= 1
            filling = closest_fill({n: c for n, c in others.items() if c}, capacity - largest)
            filling[largest] = filling.get(largest, 0) + 1
            times = min(left[n] // c for n, c in filling.items())
            plan.append((times, filling))
            for n, c in filling.items():
                left[n] -= c * times
                if not left[n]:
                    del left[n]
    return plan


def seats(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """Per length, rows ``(first rank, pieces per sequence, first sequence, offset)`` by rank."""
    table: dict[int, list] = {}
    ranked: dict[int, int] = {}
    sequence = 0
    for times, filling in plan:
        offset = 0
        for length in sorted(filling, reverse=True):
            count = filling[length]
            first = ranked.get(length, 0)
            table.setdefault(length, []).append((first, count, sequence, offset))
            ranked[length] = first + count * times
            offset += length * count
        sequence += times
    return {length: np.array(rows, dtype=np.int64) for length, rows in table.items()}


def ranked_within(rows: DataFrame, key: str, order: list[str], cells: int = RANK_CELLS) -> DataFrame:
    """Add ``_rank``, counting up from 0 within ``key`` without gaps, though one key may hold most rows."""
    spread = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = F.sum("count").over(Window.partitionBy(key).orderBy("_cell")) - F.col("count")
    starts = spread.groupBy(key, "_cell").count().select(key, "_cell", before.alias("_before"))
    inside = F.row_number().over(Window.partitionBy(key, "_cell").orderBy(*order)) - F.lit(1)
    return (
        spread.withColumn("_inside", inside).join(starts, [key, "_cell"])
        .withColumn("_rank", F.col("_before") + F.col("_inside")).drop("_cell", "_inside", "_before")
    )


def cut_texts(batches: Iterator[pa.RecordBatch], known: WordIds, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of each batch's texts, a few texts at a time, as their words take many times the room of the text."""
    end = np.uint32(END_OF_DOCUMENT).tobytes()
    for batch in batches:
        for first, data, at in text_chunks(batch.column("text")):
            texts, rows = [data[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], []
            doc_ids = batch.column("doc_id").slice(first, len(texts)).to_pylist()
            for doc_id, ids in zip(doc_ids, known.encode(texts), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total, piece if with_ids else None))
            yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=PIECE)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``capacity`` ids.

    Every document ends with the end-of-document id, so a null or empty text
    is one piece of one id.  ``ids`` holds the piece as little-endian unsigned
    32-bit numbers, or null without ``with_ids``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_texts(batches, WordIds.of(tokenizer_file), capacity, with_ids)

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; other columns are kept.

    Needs the columns ``doc_id``, ``start`` and ``length`` (1 to ``capacity``).
    Pieces that are equal in all three are told apart by their rank only.
    """
    # One row per length, at most ``capacity`` rows.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    by_length = seats(fillings(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def seat(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else ():
            table = by_length[int(lengths[rows[0]])]
            entry = table[np.searchsorted(table[:, 0], ranks[rows], side="right") - 1]
            turn, place = np.divmod(ranks[rows] - entry[:, 0], entry[:, 1])
            sequence[rows] = entry[:, 2] + turn
            offset[rows] = entry[:, 3] + place * lengths[rows]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (
        ranked_within(pieces, "length", ["doc_id", "start"])
        .withColumn("_seat", seat("length", "_rank"))
        .select(*pieces.columns, "_seat.sequence_id", "_seat.offset")
    )


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise and pack documents: one row per piece, with a checksum of its ids."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(stored(token_pieces(docs, path, with_ids=False).drop("ids"), "token-pieces"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan the training sequences of the whole corpus: which piece goes where."""
    return packed_documents(read_table(spark, base_dir, "documents"))

"""Exact de-duplication by progressive refinement.

Documents are equal when their texts agree after every run of ASCII white
space is replaced by one space.  The comparison narrows in three steps:

1. the length of the text, one number per document;
2. a hash of the first characters, among documents that share a length;
3. a SHA-256 of the whole text, among documents that share both.

Only the documents that survive step 2 have their full text compared, and
only numbers and digests are grouped, never texts.  Every grouping has a
partial step before its shuffle, so a text copied a billion times costs one
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.sized import small_or_shuffled, without_rows
from streamkit.session import stored
from streamkit.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Find groups of equal texts: ``doc_id, keep_id, group_size, kept``, one row per document.

    ``keep_id`` is the smallest id of the group and ``kept`` marks that
    document.  Empty and null texts are equal to each other.  Rows that repeat
    an id and its text are the same document delivered again: they count in
    ``group_size`` and share one ``kept``.  A group without any id has a null
    ``keep_id`` and all its rows are kept.  Only ``doc_id`` and ``text`` are
    read, so other columns may have any name.
    """
    return _compared(docs, prefix_chars).drop("told")


def _compared(docs: DataFrame, prefix_chars: int, told: Column | None = None) -> DataFrame:
    """``exact_duplicates`` with one more column, ``told``: an expression of ``text`` and the normalised ``_text``."""
    told = F.lit(None).cast("long") if told is None else told
    sized = docs.select("doc_id", "text", normalised(F.col("text")).alias("_text")).select(
        "doc_id", "_text", told.alias("told"), F.length("_text").alias("_length"),
        F.xxhash64(F.substring("_text", 1, prefix_chars)).alias("_prefix"))
    narrow = stored(sized.drop("_text"), "text-sizes")
    shared_lengths = stored(narrow.groupBy("_length").count().where("count > 1").drop("count"), "shared-lengths")
    shared = stored(
        narrow.join(small_or_shuffled(shared_lengths), "_length", "left_semi")
        .groupBy("_length", "_prefix").count().where("count > 1").drop("count"),
        "shared-prefixes",
    )
    hashed = stored(
        sized.join(small_or_shuffled(shared), ["_length", "_prefix"], "left_semi")
        .select("doc_id", "told", F.unhex(F.sha2("_text", 256)).alias("_digest")),
        "full-hashes",
    )
    groups = stored(
        hashed.groupBy("_digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "equal-texts",
    )
    compared = hashed.join(groups, "_digest", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "told",
    )
    alone = narrow.join(shared, ["_length", "_prefix"], "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "told"
    )
    return compared.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "told")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay: every text once, under its smallest id, with all columns."""
    found = _compared(docs, PREFIX_CHARS, F.xxhash64("text"))
    dropped = found.where(~F.col("kept")).select("doc_id", F.col("told").alias("text_hash")).distinct()
    return without_rows(docs, stored(dropped, "copies"))


def exact_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the id that stays for its text, the group size and the text's SHA-256."""
    return with_digests(read_table(spark, base_dir, "documents"))


def with_digests(docs: DataFrame) -> DataFrame:
    """``exact_duplicates`` with ``text_sha256``, the digest of each row's own text."""
    digest = F.unhex(F.sha2("_text", 256))
    return _compared(docs, PREFIX_CHARS, digest).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("told")).alias("text_sha256"))


EXACT_DEDUP_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""

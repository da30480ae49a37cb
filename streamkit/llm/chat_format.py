"""Preference pairs of conversations as training examples.

A chosen and a rejected conversation usually share their first turns.  The
longest common prefix of turns becomes the prompt, rendered once; what
follows on each side becomes a completion whose parts say whether they count
in the loss.  Everything is JVM-side column work on one row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "struct<turn:bigint,role:string,text:string>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _completion(turns: Column) -> Column:
    """Parts in order: the loss covers what the assistant wrote, never headers or other roles."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("loss")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("loss")),
    )))


def _after(side: str) -> Column:
    return F.slice(side, F.col("n") + F.lit(1), F.greatest(F.size(side) - F.col("n"), F.lit(0)))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Format pairs of conversations that share a ``conv_id``.

    Both inputs hold ``conv_id, turn, role, text``.  The result has one row
    per conversation found on both sides: ``conv_id``, ``prompt`` (text),
    ``n_prompt_turns``, and ``chosen`` and ``rejected``, arrays of
    ``(text, loss)`` whose texts in a row are the completion.

    Turns are ordered by number, then role and text; turns that repeat in full
    are said once.  A null text reads as empty, a null role as ``unknown``.
    Equal conversations give empty completions.  Rows without a ``conv_id``
    belong to no pair.  An example is one row, so a conversation has to fit in
    one, as it has to fit in a training sequence.
    """
    sides = chosen.select("conv_id", F.lit(True).alias("good"), "turn", "role", "text").unionByName(
        rejected.select("conv_id", F.lit(False).alias("good"), "turn", "role", "text"))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")
    pairs = (
        sides.where("conv_id is not null").groupBy("conv_id")
        .agg(F.array_sort(F.collect_set(F.when(F.col("good"), turn))).cast(f"array<{TURN}>").alias("a"),
             F.array_sort(F.collect_set(F.when(~F.col("good"), turn))).cast(f"array<{TURN}>").alias("b"))
        .where((F.size("a") > 0) & (F.size("b") > 0))
    )
    both = F.least(F.size("a"), F.size("b"))
    same = F.zip_with("a", "b", lambda x, y: x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    differs = F.array_position(same, F.lit(False)).cast("int")
    shared = F.when(differs > 0, differs - F.lit(1)).otherwise(both)
    cut = pairs.withColumn("n", shared)
    return cut.select(
        "conv_id",
        _rendered(F.slice("a", F.lit(1), F.col("n"))).alias("prompt"),
        F.col("n").alias("n_prompt_turns"),
        _completion(_after("a")).alias("chosen"),
        _completion(_after("b")).alias("rejected"),
    )

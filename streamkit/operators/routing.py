"""Tagging, branch selection and merging of record streams.

A split stream is a ``tags ARRAY<STRING>`` column.  Selecting branches and
merging them is one pass: explode the tags that name a selected branch.
That equals the union of the per-branch filters (a record carrying two
selected tags appears twice) without scanning the source once per branch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag(rules: Sequence[tuple[Column, Sequence[str]]], default: Sequence[str]) -> Column:
    """Tags from the first matching ``(predicate, tags)`` rule, else ``default``.

    A null predicate does not match.
    """
    expr = None
    for pred, tags in rules:
        arr = F.array(*[F.lit(t) for t in tags])
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    fallback = F.array(*[F.lit(t) for t in default])
    return fallback if expr is None else expr.otherwise(fallback)


def select_branch(df: DataFrame, tags: str, branch: str) -> DataFrame:
    """Records carrying ``branch``, labelled with it."""
    return df.where(F.array_contains(F.col(tags), branch)).withColumn("branch", F.lit(branch))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge streams of one schema, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def route(df: DataFrame, tags: str, branches: Sequence[str]) -> DataFrame:
    """Select several branches and merge them in one pass, labelling rows with ``branch``."""
    wanted = F.array(*[F.lit(b) for b in branches])
    picked = F.filter(F.col(tags), lambda t: F.array_contains(wanted, t))
    return df.withColumn("branch", F.explode(picked))


def comap(
    df: DataFrame,
    first: Column,
    f: Callable[[DataFrame], DataFrame],
    g: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map the ``first`` branch with ``f`` and the rest with ``g`` into one stream.

    No key matching: it is a union of two independently mapped branches.
    """
    pred = F.coalesce(first, F.lit(False))
    return f(df.where(pred)).unionByName(g(df.where(~pred)))


def comap_columns(
    df: DataFrame,
    first: Column,
    f: dict[str, Column],
    g: dict[str, Column],
) -> DataFrame:
    """``comap`` for column-wise functions, in one pass over the input.

    ``f`` and ``g`` map output names to expressions; each row takes ``f``'s
    columns when ``first`` holds and ``g``'s otherwise.  The output equals the
    union of the two mapped branches without evaluating the input twice.
    """
    if list(f) != list(g):
        raise ValueError("both branches must produce the same columns")
    pred = F.coalesce(first, F.lit(False))
    return df.select(*[F.when(pred, f[name]).otherwise(g[name]).alias(name) for name in f])


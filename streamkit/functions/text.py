"""Tokenising expressions for line feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters for the word tokenizer: ASCII letters, digits and underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def split_space(line: Column) -> Column:
    """Split on each single space and drop trailing empty tokens.

    ``"a  b "`` gives ``[a, "", b]``, ``" a"`` gives ``["", a]``, an empty
    line gives ``[""]`` and an all-space line gives ``[]``.  Tabs and other
    characters stay inside tokens.
    """
    stripped = F.rtrim(line, F.lit(" "))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def words(line: Column) -> Column:
    """Lower-case by Unicode rules, split on runs of non-word characters, drop empties."""
    return F.filter(F.split(F.lower(line), NON_WORD_RUN), lambda w: w != "")

"""Quality rules that clean a text line by line before they judge it as a whole.

Every line is held against rules of three kinds, and a line that fails one is
removed:

* punctuation: many symbols or exclamation marks for its words, or a long line without any punctuation;
* navigation: few words between separators, as in menus;
* boilerplate: a repeated line, or a phrase that belongs to the page and not to its text.

A document is rejected when that takes more than half of it, or when the
text as given is too short or repeats itself too much.  All counts are sums
over the bytes of many texts at once, so no Python runs per word or line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.hashing import LOWER, SPACE, hashed_texts, mixed, sequences, spans, text_chunks
from streamkit.sources.tables import read_table

LEAST_WORDS = 50
# Most words of a text, in percent, that may lie in repeated stretches of three words.
MOST_REPEATED = 50
# Most of a text, in percent of its characters, that its failing lines may take away.
MOST_LOST = 50
# From this many symbols, exclamation marks or separators on, a line is judged by how many it has for its words.
LEAST_MARKS = 3
SYMBOLS_PER_WORD, SHOUTS_PER_WORD, SEPARATORS_PER_WORD = 0.1, 0.25, 0.25
# A line of so many words is expected to have some punctuation.
LONG_LINE = 40
PHRASES = re.compile(
    rb"all rights reserved|privacy policy|terms of (?:use|service)|(?:use|uses|accept) (?:of )?cookies|cookie policy"
    rb"|javascript (?:is )?(?:disabled|required)|enable javascript|licensed under|lorem ipsum|skip to content")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = ("doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) +
          ", n_lines long, n_lines_removed long, base_failed boolean, kept boolean, text string")


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOL, SEPARATOR, SHOUT = _members(b"#*$%&|<>"), _members(b"|>"), _members(b"!")
# Any byte beyond ASCII may be punctuation of another script.
PUNCTUATION = _members(b".,;:?!()\"'" + bytes(range(128, 256)))


def _sums(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many marks lie between each two edges."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return np.diff(total[edges])


def repeated_words(words: np.ndarray, bounds: np.ndarray, n: int = 3) -> np.ndarray:
    """Per text, the number of words in stretches of ``n`` words that occur in it more than once."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(words)) + n <= bounds[1:][row])
    keys = sequences(words, n)[starts] ^ mixed(row[starts].astype(np.uint64) + np.uint64(1))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for i in range(n):
        covered[starts[times[which] > 1] + i] = True
    return _sums(covered, bounds)


def judge_lines(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The edges of all lines, the text each lies in, and whether it repeats an earlier line or fails any rule."""
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = edge[np.flatnonzero(data == 0x0A) + 1] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    text = np.searchsorted(at, starts, side="right") - 1
    word = ~SPACE[data]
    opens = word.copy()
    opens[1:] &= ~word[:-1] | edge[1:-1]
    words, symbols, separators, shouts, stops = (
        _sums(marks, edges) for marks in (opens, SYMBOL[data], SEPARATOR[data], SHOUT[data], PUNCTUATION[data]))

    content = spans(data, starts, ends - (data[ends - 1] == 0x0A))
    first = np.unique(content ^ mixed(text.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    repeats = words > 0
    repeats[first] = False
    phrases = np.zeros(len(starts), bool)
    found = [m.start() for m in PHRASES.finditer(LOWER[data].tobytes())]
    phrases[np.searchsorted(starts, found, side="right") - 1] = True

    def many(marks: np.ndarray, per_word: float) -> np.ndarray:
        return (marks >= LEAST_MARKS) & (marks > per_word * words)

    punctuation = many(symbols, SYMBOLS_PER_WORD) | many(shouts, SHOUTS_PER_WORD) | ((words >= LONG_LINE) & (stops == 0))
    navigation = (separators > 0) & (separators >= SEPARATORS_PER_WORD * words)
    return edges, text, repeats, punctuation | navigation | repeats | phrases


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, at in text_chunks(batch.column("text")):
            rows = len(at) - 1
            part = batch.slice(first, rows)
            (_, words, bounds), = hashed_texts(part.column("text"))
            characters = ~SPACE[data] & ((data & 0xC0) != 0x80)
            edges, text, repeats, failed = judge_lines(data, at)
            n_words, chars = np.diff(bounds), _sums(characters, at)
            again = repeated_words(words, bounds)
            lost = np.bincount(text[failed], _sums(characters, edges)[failed], rows)
            base = (n_words < LEAST_WORDS) | (100 * again > MOST_REPEATED * n_words)

            stays = np.repeat(~failed, np.diff(edges))
            size = np.concatenate([[0], np.cumsum(stays)])[at]
            kept = pa.StringArray.from_buffers(rows, pa.py_buffer(size.astype(np.int32)), pa.py_buffer(data[stays]))
            counts = (n_words, chars, _sums(SYMBOL[data], at), np.bincount(text[repeats], minlength=rows), again,
                      np.bincount(text, minlength=rows), np.bincount(text[failed], minlength=rows))
            yield pa.record_batch([
                part.column("doc_id"), *map(pa.array, counts), pa.array(base),
                pa.array(~base & (100 * lost <= MOST_LOST * chars)), kept],
                names=[field.split()[0] for field in SCHEMA.split(", ")])


def clean_lines(docs: DataFrame) -> DataFrame:
    """Remove failing lines and judge every document, one row each.

    Returns ``doc_id``; the counts of the text as given, ``n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines``; the number of
    lines removed; ``base_failed`` for texts that are too short or repeat
    themselves too much; ``kept``, false for these and for texts that lose too
    much; and ``text``, the lines that stay, whether the document is kept or not.

    Null and empty texts have no lines and fail as too short.  Rows that repeat
    an id are judged by their own texts, also without an id.  Only ``doc_id`` and
    ``text`` are read.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_clean, SCHEMA)


def line_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts they were judged by."""
    return clean_lines(read_table(spark, base_dir, "documents")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "n_lines", "n_lines_removed")

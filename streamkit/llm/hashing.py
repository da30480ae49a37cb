"""Hashes of words and word sequences for many texts at once.

Texts arrive as Arrow columns, so their bytes already lie in one buffer.  A
running polynomial over that buffer gives the hash of every word as a
difference of two entries, with no Python work per text or word.  Hashes are
unsigned 64-bit numbers with wrap-around arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Odd multipliers of the polynomials over bytes and over words.
BASE = 0x9E3779B97F4A7C15
JOIN = 0xD1342543DE82EF95
# Bytes of text hashed together; one longer text is hashed alone.
CHUNK_BYTES = 500_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
# Lower case with ASCII punctuation as spaces.
PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 0x20 for b in LOWER], np.uint8)

# Code points of scripts written without spaces between words, and of the spaces and punctuation used with them.
UNSPACED, UNSPACED_MARKS = np.zeros(1 << 21, bool), np.zeros(1 << 21, bool)
for _first, _last in (
    (0x0E00, 0x0FFF),  # Thai, Lao, Tibetan
    (0x1000, 0x109F), (0x1780, 0x17FF),  # Myanmar, Khmer
    (0x3005, 0x3007), (0x3021, 0x3029), (0x3031, 0x30FF), (0x3100, 0x312F), (0x31A0, 0x31FF),  # Japanese, Bopomofo
    (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF),  # ideographs, narrow kana
):
    UNSPACED[_first:_last + 1] = True
for _first, _last in ((0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0x30FB, 0x30FB), (0xFF01, 0xFF0F),
                      (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)):
    UNSPACED_MARKS[_first:_last + 1] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 to the 64th."""
    return np.cumprod(np.full(n, base, np.uint64)), np.cumprod(np.full(n, pow(base, -1, 1 << 64), np.uint64))


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = JOIN) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, whatever its place."""
    powers, inverses = _powers(base, 1 << max(19, len(values).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def _characters_apart(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes with the marks of unspaced scripts as spaces, and the edges of these scripts' characters."""
    edges = []
    for lead, past, size in ((0xE0, 0xF0, 3), (0xF0, 0xF8, 4)):
        at = np.flatnonzero((data >= lead) & (data < past))
        code = data[at].astype(np.int64) & (0x7F >> size)
        for i in range(1, size):
            code = code << 6 | data[at + i] & 0x3F
        mark = UNSPACED_MARKS[code]
        if mark.any():
            data = data.copy()
            data[at[mark][:, None] + np.arange(size)] = 0x20
        own = at[UNSPACED[code] & ~mark]
        edges += [own, own + size]
    return data, np.concatenate(edges)


def _word_hashes(data: np.ndarray, at: np.ndarray, edges: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and, for each text, the number of words before it; words also end at ``edges``."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    word = ~SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    if edges is not None:
        edge[edges] = True
    before = np.empty(n, bool)
    before[0], before[1:] = True, ~word[:-1]
    starts = np.flatnonzero(word & (before | edge[:n]))
    after = np.empty(n, bool)
    after[-1], after[:-1] = True, ~word[1:]
    ends = np.flatnonzero(word & (after | edge[1:])) + 1
    return spans(data, starts, ends, BASE), np.searchsorted(starts, at)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, bounds)`` for some rows at a time; a very long text comes alone.

    Row ``first + i`` holds the UTF-8 bytes from ``bounds[i]`` to
    ``bounds[i + 1]``; null texts have none.
    """
    data, at = _text_bytes(texts)
    row = 0
    while row < len(at) - 1:
        end = max(row + 1, int(np.searchsorted(at, at[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def hashed_texts(
    texts: pa.Array, table: np.ndarray | None = None, characters: bool = False
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, word hashes, bounds)`` for some rows at a time.

    Words are runs of anything but ASCII white space; row ``first + i`` holds
    the words from ``bounds[i]`` to ``bounds[i + 1]``.  Null texts have none.
    ``table`` translates the bytes first, such as ``LOWER`` or ``PLAIN``.  With
    ``characters``, each character of a script without spaces, such as Chinese
    or Thai, is a word.
    """
    for row, data, at in text_chunks(texts):
        data, edges = data if table is None else table[data], None
        if characters:
            data, edges = _characters_apart(data)
        yield row, *_word_hashes(data, at, edges)


def sequences(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, also across texts; the last ``n - 1`` are missing."""
    starts = np.arange(max(len(words) - n + 1, 0))
    return spans(words, starts, starts + n)

"""Token ids of whole texts from a cache of the ids of their words.

The tokenizer drops white space, lower-cases, and never joins characters
across white space, so a text's ids are its words' ids in a row.  Corpora
repeat their words, and a table look-up is far cheaper than merging bytes.
Arrow splits some texts and numbers their different words, so Python looks up
each of these once, and Arrow then puts the ids in the order of the texts.

Most different words of a corpus are rare, so the cache has two generations.
When the younger is full it replaces the older, and words still in use move
back.  The room taken is thus fixed, however many words a corpus has.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words in one generation of a Python worker's cache.
MOST_WORDS = 250_000
# Words that are tokenised together.
TOGETHER = 10_000
SPECIAL = "<|"
MARK = "|"
# Punctuation after a Latin letter starts a token of its own; apostrophes and the bars of special tokens may not.
STOP = r"([a-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{}~])"
# Small Latin letters, and words of nothing else in UTF-8.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
LETTERS_ONLY = re.compile(b"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


class WordIds(dict):
    """Maps a word (lower-case UTF-8) to its ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # The model spells bytes as characters: printable ones as they are, the others by the rest of its alphabet.
        spelt = {ord(c) for c in ByteLevel.alphabet()}
        self.spelling = dict(zip(sorted(set(range(256)) - spelt), sorted(spelt - set(range(256))), strict=True))
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.older: dict[bytes, bytes] = {}
        # Whether words of these letters reach the model unchanged and whole, so that it can be asked directly.
        whole = self.tokenizer.encode(LETTERS, add_special_tokens=False).ids
        self.models_letters = next(self._letter_ids([LETTERS.encode()])) == np.array(whole, dtype="<u4").tobytes()

    @classmethod
    @functools.lru_cache(maxsize=2)
    def of(cls, tokenizer_file: str) -> WordIds:
        """The cache of this Python worker, which outlives its tasks."""
        # Spark runs a task on each core, so the tokenizer needs no threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return cls(tokenizer_file)

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self._ids([word])
        return ids

    def _ids(self, words: list[bytes]) -> bytes:
        """The ids of words, parted by marks."""
        text = f" {MARK} ".encode().join(words).decode("utf-8", "replace")
        # Only the fast call leaves out the offsets of tokens.
        encoded, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, dtype="<u4").tobytes()

    def _letter_ids(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of words of small Latin letters, by the tokenizer's model alone."""
        tokenize = self.tokenizer.model.tokenize
        tokens = [tokenize(word.decode("latin-1").translate(self.spelling)) for word in words]
        data = np.fromiter((token.id for some in tokens for token in some), "<u4").tobytes()
        ends = itertools.accumulate((4 * len(some) for some in tokens), initial=0)
        return (data[start:end] for start, end in itertools.pairwise(ends))

    def learn(self, words: Iterable[bytes]) -> None:
        """Tokenise new words; those of other than small Latin letters together, parted by a mark that none of them holds."""
        if len(self) > MOST_WORDS:
            self.older = dict(self)
            self.clear()
        new, plain = [], []
        for word in itertools.filterfalse(self.__contains__, words):
            ids = self.older.get(word)
            if ids is not None:
                self[word] = ids
            elif self.models_letters and LETTERS_ONLY.fullmatch(word):
                plain.append(word)
            elif MARK.encode() not in word:
                new.append(word)
        self.update(zip(plain, self._letter_ids(plain), strict=True))
        if len(self.mark) != 1:
            return
        for at in range(0, len(new), TOGETHER):
            some = new[at:at + TOGETHER]
            data = self._ids(some)
            marks = 4 * np.flatnonzero(np.frombuffer(data, "<u4") == self.mark[0])
            if len(marks) == len(some) - 1:
                starts, ends = [0, *(marks + 4).tolist()], [*marks.tolist(), len(data)]
                self.update((w, data[a:b]) for w, a, b in zip(some, starts, ends, strict=True))

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text, given in UTF-8.  All words are held at once, so pass few texts at a time."""
        given = pa.array(texts, pa.large_binary()).view(pa.large_string())
        # Special tokens are spelt in one case, so their texts keep theirs.
        cased = pc.if_else(pc.match_substring(given, SPECIAL), given, pc.ascii_lower(given))
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(cased, STOP, r"\1 \2"))
        coded = words.flatten().view(pa.large_binary()).dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(different)
        ids = pa.array(list(map(self.__getitem__, different)), pa.large_binary()).take(coded.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy()))[words.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        for start, end in itertools.pairwise(ends):
            yield bytes(data[start:end])

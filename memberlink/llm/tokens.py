"""Token ids of whole texts, encoded once per distinct word and worker.

A text is cut at white space where the tokenizer itself always starts a new
word, so encoding the parts one by one gives the ids of the whole text. Words
repeat a lot, hence each Python worker remembers the ids of those it has met.
A word of letters only is one piece to the tokenizer and goes straight to its
merge model; others take the tokenizer's own splitting first.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Words a worker remembers at most; bounds its memory to some 120 MB.
REMEMBERED_WORDS = 500_000

# Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_MARKS = {byte: 256 + k for k, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}

# Runs that every tokenizer here takes as pieces of their own: letters, punctuation, a lone line break.
_PLAIN_RUNS = re.compile(r" ?[^\W\d_]+| ?[^\w\s']+|(?<!\n)\n(?!\n)")

# A space inside a longer run of white space does not always start a word, and Python and the
# tokenizers disagree on whether these four control characters are white space.
_UNSAFE_TO_CUT = re.compile(r"\s \s|[\x1c-\x1f]")


class TextEncoder(dict):
    """Encodes texts with one tokenizer file into little-endian id bytes of ``dtype``.

    As a dictionary it holds the id bytes of each word met so far. Strings that
    name special tokens become these, as in the tokenizer's own plain call. A null text has no ids.
    """

    def __init__(self, path: str, dtype: str):
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        normalizer = tokenizer.normalizer
        self._tokenizer, self.dtype = tokenizer, np.dtype(dtype)
        self.largest_id = max(tokenizer.get_vocab().values())
        self._normalize = normalizer.normalize_str if normalizer else str
        self._split, self._merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self._lowers = self._normalize("A") == "a"
        # Byte-level tokenizers keep the space before a word, as a mark; others drop white space.
        marked = self._split(self._normalize(" a"))[0][0]
        self._space = marked[:-1]

    def _pieces(self, word: str) -> list[str]:
        letters = word[1:] if word[0] == " " else word
        mark = self._space if word[0] == " " else ""
        if letters.isascii() and letters.isalpha():
            return [mark + (letters.lower() if self._lowers else letters)]
        letters = self._normalize(letters)
        if letters.isalpha():
            return [mark + letters.encode().decode("latin-1").translate(_BYTE_MARKS)]
        return [piece for piece, _ in self._split(self._normalize(word))]

    def __missing__(self, word: str) -> bytes:
        # Accents written as characters of their own join their letters before a word is cut.
        joined = word if word.isascii() else self._normalize(word)
        runs = () if joined[1:].isalpha() else _PLAIN_RUNS.findall(joined)
        if len(runs) > 1 and sum(map(len, runs)) == len(joined):
            ids = b"".join([self[run] for run in runs])
        else:
            tokens = [self._merge(piece) for piece in self._pieces(word)] if word else []
            ids = array(self.dtype.char, [token.id for piece in tokens for token in piece]).tobytes()
        # Common words come early, so the first ones met are the ones to keep.
        if len(self) < REMEMBERED_WORDS and len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, joined."""
        if not text:
            return b""
        if _UNSAFE_TO_CUT.search(text) or any(special in text for special in self._special):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype=self.dtype).tobytes()
        if not self._space:
            return b"".join(map(self.__getitem__, text.split()))
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


@functools.lru_cache(maxsize=2)
def text_encoder(path: str, dtype: str = "<u4") -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once per process."""
    return TextEncoder(path, dtype)

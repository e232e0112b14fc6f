"""Texts to token ids with a byte-level ``tokenizers`` file, one dictionary lookup per word.

Byte-level vocabularies cut a text before every run of white space, so what follows a single space
is always encoded alike. Each distinct word is encoded once per worker process and its ids are kept
as bytes; a text is then a join of lookups. Texts with longer runs of white space before a space,
or with special tokens, are encoded whole.
"""

from __future__ import annotations

import functools
from itertools import islice

import numpy as np

#: Words whose ids a worker keeps; of a full store, the half that has been there longest goes.
MAX_KEPT = 600_000
#: Marks of words that appeared before, one byte each.
MARKS = 1 << 22

#: The split that byte-level vocabularies of this family are trained with.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class _NeedsContext(Exception):
    """The word's ids depend on what stands next to it."""


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it prints, else the next free one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(rest)}


class _Store(dict):
    """Ids by text, with room for so many. Texts are kept from their second appearance on.

    Most different words of a large collection appear only once; they leave no more than a mark.
    """

    def __init__(self):
        self.marks = bytearray(MARKS)

    def keep(self, text: str, ids: bytes) -> bytes:
        mark = hash(text) % MARKS
        if not self.marks[mark]:
            self.marks[mark] = 1
            return ids
        if len(self) >= MAX_KEPT:
            for old in list(islice(self, max(1, MAX_KEPT // 2))):
                del self[old]
            self.marks = bytearray(MARKS)
        self[text] = ids
        return ids


class _Parts(_Store):
    """Ids of the parts that words are split into; a missing one is encoded and kept."""

    def __init__(self, model, vocabulary_size: int):
        super().__init__()
        self.tokenize = model.tokenize
        self.letters = _byte_letters()
        self.space = self.letters[0x20]
        self.ids = [i.to_bytes(4, "little") for i in range(vocabulary_size)]

    def encode(self, letters: str) -> bytes:
        found = self.tokenize(letters)
        ids = self.ids
        return ids[found[0].id] if len(found) == 1 else b"".join([ids[token.id] for token in found])

    def __missing__(self, part: str) -> bytes:
        return self.keep(part, self.encode(part.encode().decode("latin-1").translate(self.letters)))


class _Words(_Store):
    """Ids of words after a single space; a missing one is encoded, or put together from its parts, and kept."""

    def __init__(self, parts: _Parts):
        import regex

        super().__init__()
        self.parts = parts
        self.split = regex.compile(PARTS).findall

    def __missing__(self, word: str) -> bytes:
        parts = self.parts
        if word.isalpha():  # a part of its own, kept here alone
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(parts.letters)
            return self.keep(word, parts.encode(parts.space + letters))
        if word[:-1].isalpha() and word[-1] in ".,;:!?":
            return self.keep(word, self[word[:-1]] + parts[word[-1]])
        if not word or word[-1].isspace():
            raise _NeedsContext
        return self.keep(word, b"".join([parts[part] for part in self.split(" " + word)]))


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, each text closed by ``end_id``."""

    def __init__(self, path: str, end_id: int = 0):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts = _Parts(self.tokenizer.model, self.tokenizer.get_vocab_size())
        self.words = _Words(self.parts)
        self.end = end_id.to_bytes(4, "little")

    def _whole(self, text: str) -> bytes:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of the text, then the end id."""
        first, *rest = text.split(" ")
        if not first or first[-1].isspace() or any(s in text for s in self.special):
            return self._whole(text) + self.end
        try:
            head = [self.parts[part] for part in self.words.split(first)]
            return b"".join([*head, *map(self.words.__getitem__, rest), self.end])
        except _NeedsContext:
            return self._whole(text) + self.end


@functools.lru_cache(maxsize=2)
def word_encoder(path: str, end_id: int = 0) -> WordEncoder:
    """The encoder of this worker process."""
    return WordEncoder(path, end_id)

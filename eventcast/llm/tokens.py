"""Token ids of whole texts through the ``tokenizers`` library, with a word cache.

Byte-pair vocabularies split a text into words before they merge, so a word gets
the same ids wherever it stands. The encoder cuts texts where every such split
does, asks the library once for each different piece, and looks the rest up by
hash, for a whole batch of texts at a time. A text that holds one of the
vocabulary's added tokens, such as an end-of-text mark, goes to the library whole.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

from eventcast.llm.words import BASE, BLOCK_BYTES, kept_powers, mix

#: Pieces whose ids are kept, and slots of each table that finds them by hash.
MAX_KEPT, SLOT_BITS = 1_000_000, 21
LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def byte_alphabet() -> dict[int, str]:
    """Byte-level vocabularies write a visible byte as its own character and the others from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


def certain_splits(data: np.ndarray) -> np.ndarray:
    """Whether a split before each byte of UTF-8 text, but the first, is certain.

    That is before an ASCII character, other than a letter, that follows a
    letter, and before a blank or line break that follows a letter or other
    visible ASCII character. Beyond ASCII, only Latin letters count as letters.
    """
    small = data | 32
    letter = (small >= 97) & (small <= 122) & (data < 128)
    latin = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    ends_letter = letter.copy()
    ends_letter[1:] |= latin
    visible = ends_letter | ((data > 32) & (data < 127))
    blank = (data == 32) | (data == 10)
    return (ends_letter[:-1] & ~letter[1:] & (data[1:] < 128)) | (visible[:-1] & blank[1:])


def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash's place in the first and in the second table."""
    second = (hashes >> np.uint64(8)) & np.uint64((1 << SLOT_BITS) - 1)
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), second.astype(np.int64)


class CachedEncoder:
    """Encodes texts exactly as ``Tokenizer.encode`` does without special tokens, faster."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: Compared without regard to case, as a vocabulary may lower a text before it looks for them.
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.alphabet = byte_alphabet()
        self.keeps_blank = self._ask(" a") != self._ask("a")
        self.keeps_case = self._ask("A") != self._ask("a")
        #: Words may skip the library's text handling if that gives the same ids.
        self.by_word = all(self._word(w) == self._ask(w) for w in (" the", "The", " Été", "naïve", " ßa"))
        self._clear()

    def _ask(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _holds_added(self, text: str) -> bool:
        small = text.lower()
        return any(token in small for token in self.added)

    def _word(self, word: str) -> list[int]:
        text = word if self.keeps_blank else word.lstrip(" ")
        text = text if self.keeps_case else text.lower()
        return [t.id for t in self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(self.alphabet))]

    def _clear(self) -> None:
        """Piece 0 stands for none. Numbers of pieces lie in two tables, at different digits of their hashes."""
        self.slots = np.zeros((2, 1 << SLOT_BITS), np.int32)
        self.hashes, self.starts, self.ids = np.zeros(1, np.uint64), np.zeros(2, np.int64), np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        found = [self._word(w) if self.by_word and LETTERS.fullmatch(w) else self._ask(w) for w in words]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        number = np.arange(len(self.hashes), len(self.hashes) + len(words), dtype=np.int32)
        self.hashes = np.concatenate([self.hashes, hashes])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
        first, second = places(hashes)
        free = self.slots[0, first] == 0
        self.slots[0, first[free]] = number[free]
        other = self.slots[0, first] != number
        self.slots[1, second[other]] = number[other]
        return number

    def _find(self, data: bytes, first: np.ndarray, last: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece. New ones are learnt, and so are the few that later ones drove out of both tables."""
        one, two = places(hashes)
        number = self.slots[0, one]
        other = np.flatnonzero(self.hashes[number] != hashes)
        number[other] = self.slots[1, two[other]]
        missed = other[self.hashes[number[other]] != hashes[other]]
        if len(missed):
            new, at, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
            words = [data[a:b].decode("utf-8", "surrogatepass") for a, b in zip(first[missed[at]].tolist(), last[missed[at]].tolist())]
            number[missed] = self._learn(new, words)[which]
        return number

    def _block(self, texts: list[bytes]) -> list[np.ndarray]:
        joined = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        if not joined:
            return [np.zeros(0, np.int32)] * len(texts)
        data = np.frombuffer(joined, np.uint8)
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[1:-1] = certain_splits(data)
        is_edge[bounds] = True
        edges = np.flatnonzero(is_edge)
        first, last = edges[:-1], edges[1:]
        # A piece's hash is the difference of two running sums, moved back to position 0.
        total = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * kept_powers(BASE, len(data))))
        hashes = mix((total[last] - total[first]) * kept_powers(pow(BASE, -1, 1 << 64), len(data))[first])
        code = self._find(joined, first, last, hashes)
        start, length = self.starts[code], self.starts[code + 1] - self.starts[code]
        end = np.cumsum(length)
        ids = self.ids[np.arange(end[-1]) + np.repeat(start - end + length, length)]
        return np.split(ids, np.append(0, end)[np.searchsorted(first, bounds[1:-1])])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One int32 array of token ids per text."""
        if len(self.hashes) > MAX_KEPT:
            self._clear()
        whole = {i: np.array(self._ask(t), np.int32) for i, t in enumerate(texts) if self._holds_added(t)}
        raw = [b"" if i in whole else t.encode("utf-8", "surrogatepass") for i, t in enumerate(texts)]
        out, start, size = [], 0, 0
        for i, t in enumerate(raw):
            if size + len(t) > BLOCK_BYTES and i > start:
                out += self._block(raw[start:i])
                start, size = i, 0
            size += len(t)
        out += self._block(raw[start:]) if raw else []
        return [whole.get(i, ids) for i, ids in enumerate(out)]


_encoders: dict[str, CachedEncoder] = {}


def encoder(path: str) -> CachedEncoder:
    """This process's encoder for a tokenizer file, kept for later tasks."""
    if path not in _encoders:
        _encoders[path] = CachedEncoder(path)
    return _encoders[path]

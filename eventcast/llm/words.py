"""Hashes of words and word sequences for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

#: Odd numbers, so that multiplication by them can be undone modulo 2**64.
BASE, STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Blanks out every character below U+0080 but digits and letters; capitals are lowered beforehand.
FOLD = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
BLOCK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def powers(of: int, n: int) -> np.ndarray:
    row = np.full(n, of, np.uint64)
    row[:1] = 1
    return np.multiply.accumulate(row)


_powers: dict[int, np.ndarray] = {}


def kept_powers(of: int, n: int) -> np.ndarray:
    """The first ``n`` powers; those of ordinary blocks are kept for later calls."""
    if n > 2 * BLOCK_BYTES:
        return powers(of, n)
    if of not in _powers:
        _powers[of] = powers(of, 2 * BLOCK_BYTES)
    return _powers[of][:n]


def _block(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([b"", *texts, b""]).translate(FOLD), np.uint8)
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, last = edges[::2], edges[1::2]
    # A word's hash is the difference of two running sums, moved back to position 0.
    total = np.cumsum(data * kept_powers(BASE, len(data)))
    hashes = (total[last - 1] - total[first - 1]) * kept_powers(pow(BASE, -1, 1 << 64), len(data))[first]
    ends = np.cumsum([len(t) + 1 for t in texts])
    return mix(hashes), np.searchsorted(first, ends)


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """One uint64 array per text: its lower-case words, hashed, in order."""
    raw, out, start, size = [t.lower().encode("utf-8", "surrogatepass") for t in texts], [], 0, 0
    for i in range(len(raw) + 1):
        if i == len(raw) or (size + len(raw[i]) > BLOCK_BYTES and i > start):
            if i > start:
                hashes, ends = _block(raw[start:i])
                out += np.split(hashes, ends[:-1])
            start, size = i, 0
        if i < len(raw):
            size += len(raw[i]) + 1
    return out


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text, if it has words, is one run."""
    n = min(size, len(words))
    if not n:
        return words
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        runs = runs * np.uint64(STEP) + words[k : len(words) - n + 1 + k]
    return mix(runs)

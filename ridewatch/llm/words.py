"""Vectorised word hashing of Arrow text columns.

A word is a run of bytes of a :class:`Alphabet`; A-Z are lower-cased first. Every word gets a
64-bit hash that depends on its bytes alone, so hashes agree between tasks and machines. Texts are
hashed as one byte buffer with numpy, in slices of bounded size, whatever the length of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes (after lower-casing A-Z) belong to words."""

    name: str
    in_word: bytes

    @property
    def mask(self) -> np.ndarray:
        return np.frombuffer(self.in_word, dtype=np.bool_)


def _alphabet(name: str, in_word) -> Alphabet:
    return Alphabet(name, bytes(bool(in_word(b)) for b in range(256)))


#: Words are whatever white space separates.
SPACED = _alphabet("spaced", lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of digits, letters and non-ASCII characters.
ALNUM = _alphabet("alnum", lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (in a new array)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def ascending(values: np.ndarray) -> np.ndarray:
    """Places of unsigned 64-bit numbers in ascending order, equal ones by place.

    Each number's place stands in its low bits while they are sorted, which is much faster than sorting
    places. Where those bits would have told numbers apart, places are sorted after all.
    """
    low = np.uint64((1 << len(values).bit_length()) - 1)
    keys = values << np.uint64(min(63, 64 - int(values.max(initial=0)).bit_length()))
    keys &= ~low
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    keys &= low
    order = keys.view(np.int64)
    found = values[order]
    return order if (found[1:] >= found[:-1]).all() else np.argsort(values, kind="stable")


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct unsigned 64-bit number, in ascending order, and which of them each value is."""
    order = ascending(values)
    found = values[order]
    new = np.ones(len(values), np.bool_)
    np.not_equal(found[1:], found[:-1], out=new[1:])
    which = np.empty(len(values), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a column of texts: text i has words ``first[i]:first[i + 1]``."""

    data: np.ndarray  # lower-cased bytes of all texts
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text(self, i: int, j: int) -> bytes:
        """Words i to j (exclusive), joined by single spaces."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[i:j], self.ends[i:j], strict=True))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Find and hash the words of every text."""
    raw, offsets = text_bytes(texts)
    data, mask = _LOWER[raw], alphabet.mask
    edge = np.zeros(len(data) + 1, np.bool_)  # a new text starts a new word
    edge[offsets] = True
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = mask[data]
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    powers = inverse = np.empty(0, np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        if high - low > len(powers):
            size = max(high - low, min(len(data), SLICE_BYTES))
            powers, inverse = _powers(_BASE, size), _powers(_INVERSE, size)
        terms = (data[low:high].astype(np.uint64) + np.uint64(1)) * powers[: high - low]
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(terms, out=total[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = (total[e] - total[s]) * inverse[s]
        i = j
    return Words(data, mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; positions near a text's end run into the next text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)

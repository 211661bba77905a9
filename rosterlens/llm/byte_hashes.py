"""Texts of an Arrow column as one byte array, and polynomial hashes of any part of it.

Hashes are sums of random 64-bit values of the bytes, weighted by powers of an
odd base, modulo 2^64. From the sums up to each position, the hash of a part
follows in one subtraction.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd bases of the two independent hashes.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
#: Words hashed at once: their prefix sums take eight bytes for each byte of text.
HASHED_WORDS = 1 << 15
#: Bytes between words.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_SPACE = np.isin(np.arange(256), list(SPACES))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every bit of the result depends on all."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _values(base: int) -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """base^0, base^1, ...; kept, and grown when a longer text comes."""
    if base not in _POWERS or len(_POWERS[base]) < size:
        powers = np.full(max(size, 1 << 16), base, np.uint64)
        powers[0] = 1
        _POWERS[base] = np.multiply.accumulate(powers)
    return _POWERS[base][:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each starts (one more: the end). A null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(ends):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


@dataclass(frozen=True)
class PrefixHashes:
    """Sums that give the hash of any part of ``data`` in constant time."""

    sums: np.ndarray
    base: int

    @classmethod
    def of(cls, data: np.ndarray, base: int = BASES[0]) -> PrefixHashes:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_values(base)[data] * _powers(base, len(data)), out=sums[1:])
        return cls(sums, base)

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]``, the same wherever the part stands."""
        inverse = pow(self.base, -1, 1 << 64)
        return mixed((self.sums[end] - self.sums[start]) * _powers(inverse, len(self.sums))[start])


@dataclass(frozen=True)
class Words:
    """Words of many texts: where each starts and ends, and which text it is in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray) -> Words:
        """Runs of bytes other than ``SPACES`` within the texts that begin at ``starts``."""
        word = np.zeros(len(data) + 2, bool)
        word[1:-1] = ~IS_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[starts] = True
        start = np.flatnonzero(word[1:] & (~word[:-1] | cut))
        end = np.flatnonzero(word[:-1] & (~word[1:] | cut))
        return cls(start, end, np.searchsorted(starts, start, side="right") - 1)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash of each word, the same wherever it stands."""
        out = np.empty(len(self.start), np.uint64)
        for i in range(0, len(out), HASHED_WORDS):
            start, end = self.start[i : i + HASHED_WORDS], self.end[i : i + HASHED_WORDS]
            out[i : i + HASHED_WORDS] = PrefixHashes.of(data[start[0] : end[-1]]).part(start - start[0], end - start[0])
        return out

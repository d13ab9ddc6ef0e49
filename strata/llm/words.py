"""Words and word shingles of whole texts, hashed in columns instead of one by one.

A batch of texts arrives as one Arrow array, whose texts lie end to end in one
buffer.  Words are found by byte class and hashed with prefix sums of that
buffer, so the cost per byte is a few vector operations.  The buffer is worked
through in pieces cut between words: memory stays bounded for any text length.

Word hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def byte_class(separators: bytes) -> np.ndarray:
    """A table that tells for each byte whether it separates words."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = True
    return table


#: Words are runs of anything but white space.
SPACE = byte_class(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and any non-ASCII character.
NOT_WORD = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@functools.cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    with np.errstate(over="ignore"):
        up = np.full(length, _BASE, dtype=np.uint64)
        down = np.full(length, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and each text's bounds (null: empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray, separates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in the buffer; no word runs on into the next text."""
    inside = ~separates[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_exact(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the given words of a buffer, byte by byte as they are."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, begin + PIECE_BYTES, side="right")))
        stop = ends[upto - 1]
        up, down = _powers(1 << int(max(stop - begin, PIECE_BYTES) - 1).bit_length())
        sums = np.zeros(stop - begin + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[begin:stop]] * up[: stop - begin], out=sums[1:])
        first, last = starts[done:upto] - begin, ends[done:upto] - begin
        hashes[done:upto] = mix((sums[last] - sums[first]) * down[first])
        done = upto
    return hashes


def hash_words(texts: pa.Array, separates: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with A-Z in lower case, in order; and where each text's words begin.

    ``firsts`` has one entry more than there are texts: the words of text ``i``
    are ``hashes[firsts[i]:firsts[i + 1]]``.  A null text has no words.
    """
    data, bounds = text_buffer(texts)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    starts, ends = word_bounds(data, bounds, separates)
    firsts = np.searchsorted(starts, bounds)
    return hash_exact(_LOWER[data], starts, ends), firsts


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; run ``i`` begins at word ``i``."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += words[k : k + count]
    return mix(total)

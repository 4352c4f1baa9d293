"""Words and word shingles of whole texts as 64-bit hashes, computed for a whole Arrow column at once.

A word is a run of bytes other than the ASCII separators (space and 0x09-0x0D),
with A-Z lower-cased. Hashing reads the column's bytes in blocks, so memory
stays bounded for texts of any length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SEPARATORS = [0x20, *range(0x09, 0x0E)]


def _byte_values(separators: list[int]) -> np.ndarray:
    """A random 64-bit value per byte, equal for both cases of an ASCII letter, 0 for separators."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[separators] = 0
    return values


BYTE_VALUES = _byte_values(_SEPARATORS)
# The same, with ASCII punctuation as separators too.
PLAIN_BYTE_VALUES = _byte_values(_SEPARATORS + [b for b in range(0x21, 0x7F) if not chr(b).isalnum()])


def _powers(base: np.uint64) -> np.ndarray:
    steps = np.full(BLOCK_BYTES + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE)
_INVERSES = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES):
    """Consecutive (start, stop) ranges of rows holding about ``most_bytes`` of text each, one row at least."""
    ends = text_offsets(texts)[1:]
    start = 0
    while start < len(texts):
        floor = ends[start - 1] if start else text_offsets(texts)[0]
        stop = max(start + 1, int(np.searchsorted(ends, floor + most_bytes, side="right")))
        yield start, stop
        start = stop


def text_offsets(texts: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's first byte (with the end as last entry). Nulls are empty."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = text_offsets(texts)
    data = texts.buffers()[2]
    if data is None:
        return np.empty(0, np.uint8), offsets * 0
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, values: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (with the end as last entry)."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = values[data] != 0
    edge = np.zeros(len(data) + 1, bool)  # a text's end also ends its last word
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = int(np.searchsorted(ends, base + BLOCK_BYTES, side="right"))
        if upto == done:  # one word longer than a block
            hashes[done] = _long_word(values[data[base:ends[done]]])
            done += 1
            continue
        block = values[data[base:ends[upto - 1]]]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * _POWERS[:len(block)], out=sums[1:])
        first, last = starts[done:upto] - base, ends[done:upto] - base
        hashes[done:upto] = (sums[last] - sums[first]) * _INVERSES[first]
        done = upto
    return mix(hashes), np.searchsorted(starts, offsets)


def _long_word(block: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for i in range(0, len(block), BLOCK_BYTES):
        part = block[i:i + BLOCK_BYTES]
        total += int((part * _POWERS[:len(part)]).sum(dtype=np.uint64)) * scale
        scale = scale * int(_POWERS[BLOCK_BYTES]) % (1 << 64)
    return np.uint64(total % (1 << 64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``size`` consecutive words, mixed."""
    n = max(0, len(words) - size + 1)
    h = np.zeros(n, np.uint64)
    for j in range(size):
        h = h * _BASE + words[j:j + n]
    return mix(h)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS):
    """For each text its distinct shingle hashes in ascending order.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    for start, stop in slices(texts):
        words, first = word_hashes(texts.slice(start, stop - start))
        windows = window_hashes(words, size)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(windows[a:b - size + 1])
            else:
                yield window_hashes(words[a:b], b - a) if b > a else words[:0]

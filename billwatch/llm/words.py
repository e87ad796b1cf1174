"""Words of many texts at once, as numpy arrays.

A column of texts lies in one UTF-8 buffer.  Word boundaries and 64-bit word
hashes are computed over that buffer, without a Python object per word, so a
task handles tens of megabytes a second.  Only ASCII bytes separate words, which
never cuts a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
#: Bytes whose words are hashed at once.  The 64-bit numbers of a block fit a processor's cache.
HASH_BYTES = 1 << 17
WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_WORD = bytes(b for b in range(128) if not chr(b).isalnum())
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Words:
    """The words of consecutive rows; row ``r`` has words ``bounds[r]`` to ``bounds[r + 1]``."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for i below at least ``n``."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        steps = np.empty((2, max(n, 1 << 16)), np.uint64)
        steps[0], steps[1] = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        steps[:, 0] = 1
        have = _powers[base] = tuple(np.multiply.accumulate(steps, axis=1))
    return have


def sequence_hashes(hashes: np.ndarray, size: int, base: int = _BASE) -> np.ndarray:
    """A hash for each ``size`` consecutive values: equal sequences have equal hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, inverse = powers(len(hashes), base)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:len(hashes)])])
    return mix((sums[size:] - sums[:-size]) * inverse[:n])


def words_of(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False) -> Iterator[Words]:
    """Cut texts (null: empty) at runs of separator bytes; yields chunks of whole rows."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    codes = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes = mix(codes)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        edges = offsets[row:last + 1] - offsets[row]
        chunk = data[offsets[row]:offsets[last]]
        n = len(chunk)
        word = inside[chunk]
        cuts = edges[:-1][edges[:-1] < n]
        before = np.concatenate([[False], word[:-1]])[:n]
        before[cuts] = False
        after = np.concatenate([word[1:], [False]])[:n]
        after[cuts[cuts > 0] - 1] = False
        starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        hashes = np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            at = starts[first]
            until = max(first + 1, int(np.searchsorted(ends, at + HASH_BYTES, "right")))
            some = codes[chunk[at:ends[until - 1]]]
            power, inverse = powers(len(some) + 1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(some * power[:len(some)])])
            begin = starts[first:until] - at
            hashes[first:until] = mix((sums[ends[first:until] - at] - sums[begin]) * inverse[begin])
            first = until
        yield Words(row, hashes, np.searchsorted(starts, edges), starts, ends, chunk)
        row = last


def range_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """A hash for each run of values ``starts[i]`` to ``ends[i]``; equal runs have equal hashes."""
    power, inverse = powers(len(hashes) + 1, base)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:len(hashes)])])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

"""Vectorised word splitting and hashing of Arrow text columns.

Texts are handled as the UTF-8 bytes Arrow already holds: one pass marks the
bytes that belong to words, and word hashes come from running sums, so no
Python object is made per word. Blocks of texts are cut by size, which bounds
the memory of a task whatever the batch size; only a single text longer than a
block makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_GRAM = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = values.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS: dict[str, np.ndarray] = {}


def position_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _POWERS["up"], _POWERS["down"] = _powers(_ODD, size), _powers(_INVERSE, size)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any byte span."""
    up, _ = position_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal bytes give equal hashes anywhere."""
    _, down = position_powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_class(separators: bytes) -> np.ndarray:
    """True for every byte value that belongs to words."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


#: Words are runs of anything but blanks: [^\x20\x09-\x0D]+
BLANK_SEPARATED = byte_class(b" \t\n\x0b\x0c\r")
#: Words are runs of letters, digits and non-ASCII characters (lower case).
ALPHANUMERIC = byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of texts of about ``block_bytes``.

    A null text counts as empty. ``offsets`` has one entry more than there are
    texts and starts at 0.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a block: byte spans and hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one entry more than there are texts

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the runs of ``n`` words that stay in one text."""
        if len(self.hashes) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        count = len(self.hashes) - n + 1
        combined = self.hashes[:count].copy()
        for i in range(1, n):
            combined *= _GRAM
            combined += self.hashes[i:count + i]
        crossing = self.first[1:][:, None] - np.arange(1, n) if n > 1 else np.zeros((0, 0), np.int64)
        inside = np.ones(count, dtype=bool)
        crossing = crossing[(crossing >= 0) & (crossing < count)]
        inside[crossing] = False
        positions = np.flatnonzero(inside)
        return positions, mix(combined[positions])


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, lower: bool = True) -> Words:
    """Split the texts of a block into words of the byte class ``in_word``."""
    if lower:
        data = _LOWER[data]
    inside = in_word[data]
    first_byte = np.zeros(len(data) + 1, dtype=bool)
    first_byte[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | first_byte[:-1]))
    ends = np.flatnonzero(inside & (~after | first_byte[1:])) + 1
    hashes = span_hash(running_hash(data), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))

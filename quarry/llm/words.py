"""Words of many texts at once, as arrays of 64-bit hashes.

Tasks that look at every word of a large table spend most of their time splitting
strings. These helpers read the bytes of an Arrow text column directly: bytes are
classed by a lookup table, and a word's hash is the difference of two prefix sums
of a polynomial over the bytes. UTF-8 bytes above 127 never occur inside an ASCII
character, so classing single bytes is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; it bounds the memory of the temporary arrays, which take
#: up to a hundred bytes for each byte of text.
SLICE_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Every byte but the space and the control characters 9 to 13.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

#: Digits, lower-case letters and every byte of a non-ASCII character.
LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
LETTER_OR_DIGIT[48:58] = LETTER_OR_DIGIT[97:123] = LETTER_OR_DIGIT[128:] = True

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """Bytes of consecutive rows; row ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a ``Texts``; those of row ``i`` are ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a text column (NULL as empty) in slices of about ``limit`` bytes; a
    longer text is a slice of its own."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        part = bounds[first: last + 1]
        yield Texts(first, content[part[0]: part[-1]], part - part[0])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all of their bits look random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def split_words(texts: Texts, word_bytes: np.ndarray, fold: np.ndarray | None = LOWER) -> Words:
    """Lower-case A-Z (or replace bytes by ``fold``, or none) and split into runs of
    ``word_bytes``, never across rows."""
    data = texts.data if fold is None else fold[texts.data]
    inside = word_bytes[data]
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.bounds] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    after = np.concatenate((inside[1:], [False])) if n else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
    inverse = pow(_BASE, -1, 1 << 64)
    hashes = mixed((sums[ends] - sums[starts]) * _powers(inverse, n + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.bounds))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, in order."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k: k + n]
    return mixed(total)

"""Hashes of words and of runs of words, for whole Arrow columns of text at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A word's hash is a polynomial of its bytes modulo
2^64, computed for all words of a column with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20260601)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BYTE_VALUES[[0x20, *range(0x09, 0x0E)]] = 0
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
RUN_FACTORS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of a column of texts.

    `hashes`, `starts` and `ends` have an entry for each word; the last two are
    byte positions in `data`, which holds all texts end to end. `first` has the
    index of each text's first word and `offsets` its first byte; both end with
    one more entry for the end of the last text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread differences over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        for k, factor in enumerate((BASE, INVERSE)):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            _powers[k] = np.multiply.accumulate(row)
    return _powers[0][:n], _powers[1]


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Hash every word of a string column without nulls; fold_case takes A to Z as a to z."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])  # drops the offset of a slice
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    begin = int(offsets[0])
    data = np.frombuffer(data, np.uint8)[begin : int(offsets[-1])] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - begin
    values = (FOLDED_VALUES if fold_case else BYTE_VALUES)[data]
    inside = values != 0
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    edges = offsets[offsets < len(data)]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = powers(len(data))
    hashes = np.add.reduceat(values * up, starts) * down[starts] if len(starts) else np.zeros(0, np.uint64)
    return Words(mix(hashes + (ends - starts).astype(np.uint64)), starts, ends, np.searchsorted(starts, offsets), offsets, data)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` neighbouring hashes, across text borders too."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += hashes[k : k + n] * RUN_FACTORS[k]
    return mix(total)


def starts_of_runs(first: np.ndarray, length: int) -> np.ndarray:
    """Which runs of `length` words lie within one text, as indexes into hash_runs."""
    n = max(0, int(first[-1]) - length + 1)
    allowed = np.ones(n, bool)
    for border in first[1:-1].tolist():
        allowed[max(0, border - length + 1) : border] = False
    return np.flatnonzero(allowed)


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `size` bytes of text, one row at least."""
    lengths = batch.column(column).cast(pa.large_string())
    offsets = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end

"""Removing passages that occur earlier in the corpus, exactly, with a count-min sketch in front.

A window is `window` consecutive words of one document. A word goes if any
window over it also starts earlier: in a row before this one, or further up in
the same text. Three passes do this without shuffling every window:

1. Count. Each window is represented by the smallest hash among the shorter
   runs inside it, so equal windows share a representative while one run
   represents about seven windows. Every partition counts its representatives
   into sketch cells, and the partitions' cells are added up. A cell can count
   too much, never too little.
2. Group. Windows whose representative may have occurred twice are grouped by
   their own hash, and all but the first of equal windows are reported.
   Partitions send only their first of equal windows; of the others it is
   known that an earlier one exists.
3. Remove the reported words from each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.tables import save_and_reread
from trailmark.llm.text_hashing import Words, hash_runs, hash_words, mix, slices, starts_of_runs

SLICE_BYTES = 2 << 20
BLOCK_BITS = 20
NO_ID = (1 << 63) - 1
SKETCH_SALTS = (np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25))


class Sketch(NamedTuple):
    """For each row of the sketch, one bit per cell: whether it counted two or more."""

    rows: list[np.ndarray]
    bits: int

    def repeated(self, values: np.ndarray) -> np.ndarray:
        """Which values may have been counted twice: all that were, and a few more."""
        answer = np.ones(len(values), bool)
        for row, salt in zip(self.rows, SKETCH_SALTS, strict=True):
            cells = cells_of(values, salt, self.bits)
            answer &= (row[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        return answer


def cells_of(values: np.ndarray, salt: np.uint64, bits: int) -> np.ndarray:
    return (mix(values ^ salt) >> np.uint64(64 - bits)).astype(np.int64)


def representatives(hashes: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """The smallest run hash inside each window of words, and how many runs it was chosen from."""
    run = max(1, window * 2 // 5)
    runs, choices = hash_runs(hashes, run), window - run + 1
    smallest, width = runs, 1
    while width < choices:
        step = min(width, choices - width)
        smallest, width = np.minimum(smallest[: len(smallest) - step], smallest[step:]), width + step
    return smallest, choices


def occurrences(hashes: np.ndarray, windows: np.ndarray, window: int) -> np.ndarray:
    """The representative of each window in `windows`, once for each place it stands in.

    Neighbouring windows with one representative usually mean the same run. It
    is another run if one with that hash has just entered or left the window.
    """
    smallest, choices = representatives(hashes, window)
    if not len(windows):
        return smallest[:0]
    runs = hash_runs(hashes, max(1, window * 2 // 5))
    here = smallest[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (here[1:] != here[:-1]) | (np.diff(windows) != 1)
    new |= runs[windows + choices - 1] == here
    left = windows > 0
    new[left] |= runs[windows[left] - 1] == smallest[windows[left] - 1]
    return here[new]


def text_column(batch: pa.RecordBatch) -> pa.Array:
    return batch.column("text").cast(pa.large_string()).fill_null("")


def build_sketch(docs: DataFrame, window: int, bits: int) -> Sketch:
    """Count representatives in cells, partition by partition, and keep which cells reached two.

    The driver receives one bit per cell, 2 * 2^bits in all, whatever the corpus holds.
    """
    block_bits = min(BLOCK_BITS, bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            values = np.concatenate(waiting)
            for row, salt in enumerate(SKETCH_SALTS):
                cells = np.sort(cells_of(values, salt, bits))
                blocks = np.arange(1 << (bits - block_bits))
                cuts = np.searchsorted(cells, np.append(blocks, len(blocks)) << block_bits)
                parts = [(cells[a:b] & ((1 << block_bits) - 1)).astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array(blocks * 2 + row), "cells": pa.array(parts, pa.binary())}
                ).filter(pa.array(np.diff(cuts) > 0))

        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = hash_words(text_column(part))
                waiting.append(occurrences(words.hashes, starts_of_runs(words.first, window), window))
                held += len(waiting[-1])
                if held > 4_000_000:
                    yield from counted()
                    waiting, held = [], 0
        if held:
            yield from counted()

    def add_up(part: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << block_bits, np.uint8)
        for batch in batches:
            for cells in batch.column("cells").to_pylist():
                found, times = np.unique(np.frombuffer(cells, "<u4"), return_counts=True)
                counts[found] = np.minimum(counts[found] + np.minimum(times, 2), 2)
        packed = np.packbits(counts == 2, bitorder="little").tobytes()
        yield pa.RecordBatch.from_pydict({"part": [part[0].as_py()], "bits": pa.array([packed], pa.binary())})

    cells = docs.select("text").mapInArrow(count, "part long, cells binary")
    merged = cells.groupBy("part").applyInArrow(add_up, "part long, bits binary")
    rows = [np.zeros((1 << bits) // 8, np.uint8) for _ in SKETCH_SALTS]
    size = (1 << block_bits) // 8
    for part, packed in merged.toLocalIterator():
        block, row = divmod(part, 2)
        rows[row][block * size : (block + 1) * size] = np.frombuffer(packed, np.uint8)
    return Sketch(rows, bits)


def repeated_windows(docs: DataFrame, sketch: Sketch, window: int, groups: int) -> DataFrame:
    """(row, starts): the windows of each row that also start earlier, by their first word.

    `docs` has doc_id, text_key, row and text. Rows are ordered by the first three, of which `row` tells all rows apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sketch)  # 2 * 2^bits bits
    names = ["part", "hashes", "rows", "starts", "doc_ids", "text_keys", "row_ids"]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield from first_of_equals(part)

    def first_of_equals(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        part = part.take(pc.sort_indices(part, sort_keys=[(name, "ascending") for name in ("doc_id", "text_key", "row")]))
        words = hash_words(text_column(part))
        windows = starts_of_runs(words.first, window)
        marks = representatives(words.hashes, window)[0][windows]
        repeated = shared.value.repeated(marks)
        windows, marks = windows[repeated], marks[repeated]
        hashes = hash_runs(words.hashes, window)[windows]
        rows = np.searchsorted(words.first, windows, side="right") - 1
        starts = windows - words.first[rows]
        _, first = np.unique(hashes, return_index=True)
        seen = np.ones(len(hashes), bool)
        seen[first] = False
        doc_ids, text_keys, row_ids = (part.column(name).to_numpy() for name in ("doc_id", "text_key", "row"))

        def packed(group: int, chosen: np.ndarray, known: bool) -> list:
            own, local = np.unique(rows[chosen], return_inverse=True)
            return [
                group,
                b"" if known else hashes[chosen].tobytes(),
                local.astype("<i4").tobytes(),
                starts[chosen].astype("<i4").tobytes(),
                doc_ids[own].tobytes(),
                text_keys[own].tobytes(),
                row_ids[own].tobytes(),
            ]

        # Equal windows share a representative, and so do most neighbours, which then meet in one group.
        group = (marks[first] % np.uint64(groups)).astype(np.int64)
        order = np.lexsort((first, group))
        first, group = first[order], group[order]
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else np.zeros(1, int)
        out = [packed(int(group[a]), first[a:b], False) for a, b in zip(cuts, cuts[1:], strict=False)]
        if seen.any():
            out.append(packed(int(text_keys[0]) % groups, np.flatnonzero(seen), True))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in out], pa.int64()), *(pa.array([row[k] for row in out], pa.binary()) for k in range(1, 7))], names=names)

    def all_but_first(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        for batch in batches:
            for row in batch.to_pylist():
                local, starts = np.frombuffer(row["rows"], "<i4"), np.frombuffer(row["starts"], "<i4")
                doc_ids, text_keys, row_ids = (np.frombuffer(row[name], "<i8")[local] for name in ("doc_ids", "text_keys", "row_ids"))
                if row["hashes"]:
                    for column, values in zip(columns, (np.frombuffer(row["hashes"], "<u8"), doc_ids, text_keys, row_ids, starts), strict=True):
                        column.append(values)
                else:
                    yield by_row(row_ids, starts)
        if columns[0]:
            hashes, doc_ids, text_keys, row_ids, starts = (np.concatenate(column) for column in columns)
            order = np.lexsort((starts, row_ids, text_keys, doc_ids, hashes))
            later = order[1:][np.diff(hashes[order]) == 0]
            if len(later):
                later = later[np.lexsort((starts[later], row_ids[later]))]
                yield by_row(row_ids[later], starts[later])

    def by_row(row_ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        """One entry for each row, whose windows stand next to each other."""
        cuts = np.flatnonzero(np.diff(row_ids, prepend=~row_ids[0]))
        lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(starts)).astype(np.int32)), pa.array(starts.astype(np.int32)))
        return pa.RecordBatch.from_arrays([pa.array(row_ids[cuts]), lists], names=["row", "starts"])

    sent = docs.select("doc_id", "text_key", "row", "text").mapInArrow(
        candidates, "part long, hashes binary, rows binary, starts binary, doc_ids binary, text_keys binary, row_ids binary"
    )
    return sent.groupBy("part").applyInArrow(all_but_first, "row long, starts array<int>")


def without_words(words: Words, row: int, starts: np.ndarray, window: int) -> tuple[bytes, int]:
    """The text of one row of `words` without the words under the windows at `starts`, and how many those are."""
    a, b = int(words.first[row]), int(words.first[row + 1])
    change = np.zeros(b - a + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    gone = change.cumsum()[:-1] > 0
    begins = np.append(words.starts[a:b], words.offsets[row + 1])
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
    kept = [words.data[begins[first] : begins[last]].tobytes() for first, last in edges.reshape(-1, 2).tolist()]
    return b"".join(kept), int(gone.sum())


def remove_repeats(docs: DataFrame, window: int = 20, cell_bits: int | None = None) -> DataFrame:
    """`docs` with repeated passages cut from `text`, plus n_words and n_removed (words before, and taken out).

    Needs doc_id and text; all other columns are passed on, but for n_words and
    n_removed, which are replaced. Earlier means a smaller doc_id; rows without
    one come last, and rows that share one are ordered by their text. Of rows
    equal in both, one counts as the first and keeps its words. White space between kept words stays. A null
    text stays null and has no words. `cell_bits` sets the size of the sketch;
    by default it follows the size of the corpus up to 2^28 cells a row, beyond
    which more windows are grouped and the result is the same.
    """
    if window > 60:
        raise ValueError("window must be at most 60 words")
    keyed = docs.drop("n_words", "n_removed").withColumns(
        {
            "__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
            "__key": F.xxhash64(F.coalesce("text", F.lit(""))),
            "__row": F.monotonically_increasing_id(),
        }
    )
    keyed = save_and_reread(keyed, "numbered_documents")  # a row keeps its number in all passes
    size = keyed.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = cell_bits or min(28, max(12, int(size // 8).bit_length()))
    plain = keyed.select(F.col("__id").alias("doc_id"), F.col("__key").alias("text_key"), F.col("__row").alias("row"), "text")
    sketch = build_sketch(plain, window, bits)
    found = repeated_windows(plain, sketch, window, groups=max(64, int(size >> 21)))
    starts = found.groupBy(F.col("row").alias("__row")).agg(F.flatten(F.collect_list("starts")).alias("__starts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield removed(part)

    def removed(part: pa.RecordBatch) -> pa.RecordBatch:
        words = hash_words(text_column(part))
        texts, counts = part.column("text").to_pylist(), np.zeros(part.num_rows, np.int64)
        lists = part.column("__starts")
        for row in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)).tolist():
            kept, counts[row] = without_words(words, row, np.array(lists[row].as_py()), window)
            texts[row] = kept.decode("utf-8")
        new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(counts)}
        return pa.RecordBatch.from_arrays([new[name] if name in new else part.column(name) for name in schema.names], names=schema.names)

    others = keyed.drop("__id", "__key")
    schema = others.drop("__row").selectExpr("*", "0L AS n_words", "0L AS n_removed").schema
    return others.join(starts, "__row", "left").mapInArrow(remove, schema)

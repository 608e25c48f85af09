"""Packing documents into training sequences of equal attention cost.

The cost of a piece of n tokens is estimated as n + weight * n^2: the linear
layers plus attention within the piece. Documents go in descending order of
length, each to the cheapest sequence that still has room for it. What fits
nowhere whole is cut to fill the room that is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.piece_encoding import as_bytes, encoder
from trailmark.llm.token_files import id_lists

#: Attention against linear cost of a transformer layer of width 1024: n / (6 * width) for each token.
ATTENTION_WEIGHT = 1 / 6144
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def sequence_rooms(n_tokens: int, context: int) -> np.ndarray:
    """Lengths of the sequences for so many tokens: full ones, and powers of two for the rest, so that none is padded."""
    rest = n_tokens % context
    return np.array([context] * (n_tokens // context) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1], np.int64)


def pack(lengths: np.ndarray, context: int, weight: float = ATTENTION_WEIGHT) -> np.ndarray:
    """Rows (document, start, length, sequence, offset), one for each piece, by sequence and offset.

    Whole runs of `context` tokens of a long document fill sequences of their own.
    """
    full = np.repeat(np.arange(len(lengths)), lengths // context)
    first = np.concatenate([[0], np.cumsum(lengths // context)])[:-1]
    pieces = [(d, (i - first[d]) * context, context, i, 0) for i, d in enumerate(full.tolist())]

    rest = lengths % context
    free = sequence_rooms(int(rest.sum()), context)
    used, cost, left = np.zeros(len(free), np.int64), np.zeros(len(free)), []

    def put(document: int, start: int, length: int, sequence: int) -> None:
        pieces.append((document, start, length, len(full) + sequence, int(used[sequence])))
        used[sequence] += length
        free[sequence] -= length
        cost[sequence] += length + weight * length * length

    for document in np.argsort(-rest, kind="stable").tolist():
        length, start = int(rest[document]), int(lengths[document] - rest[document])
        if length:
            choice = int(np.where(free >= length, cost, np.inf).argmin())
            if free[choice] >= length:
                put(document, start, length, choice)
            else:
                left.append((document, start, length))
    room = iter(np.flatnonzero(free).tolist())
    sequence = next(room, None)
    for document, start, length in left:
        while length:
            part = min(length, int(free[sequence]))
            put(document, start, part, sequence)
            start, length = start + part, length - part
            if not free[sequence]:
                sequence = next(room, None)
    rows = np.array(pieces, np.int64).reshape(-1, 5)
    return rows[np.lexsort((rows[:, 4], rows[:, 3]))]


def pack_documents(
    docs: DataFrame, definition: str, end_id: int, context: int = 4096, group_tokens: int = 1 << 22, with_ids: bool = True
) -> DataFrame:
    """Pieces of all `docs` (doc_id, text) packed into sequences of at most `context` tokens, a power of two.

    Documents are encoded with the tokenizers file whose text is `definition`,
    end with `end_id`, and are packed where they are read, in groups of about
    `group_tokens`, so nothing is shuffled and a task holds one group. Each
    token lies in exactly one piece. A null text is an empty document of one
    token; rows without doc_id or with a repeated one are packed like any
    other; an empty table gives no rows. Other columns are ignored. `with_ids`
    adds the ids of each piece.
    """
    if context < 1 or context & (context - 1):
        raise ValueError("context must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file
    end = as_bytes([end_id])

    def packed(doc_ids: list, encoded: list[bytes], first_sequence: int) -> pa.RecordBatch:
        lengths = np.array([len(ids) // 4 for ids in encoded], np.int64)
        rows = pack(lengths, context)
        document, start, length, sequence, offset = rows.T
        parts = [encoded[d][4 * a : 4 * (a + n)] for d, a, n in rows[:, :3].tolist()]
        columns = {
            "doc_id": pa.array([doc_ids[d] for d in document.tolist()], pa.int64()),
            "start": pa.array(start),
            "length": pa.array(length),
            "ids_crc32": pa.array([zlib.crc32(part) for part in parts], pa.int64()),
            "doc_tokens": pa.array(lengths[document]),
            "sequence_id": pa.array(first_sequence + sequence),
            "offset": pa.array(offset),
        }
        if with_ids:
            columns["ids"] = id_lists(b"".join(parts), length)
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, encoded, waiting = [], [], 0
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(shared.value).encode(texts), strict=True):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                waiting += len(ids) // 4 + 1
                if waiting >= group_tokens:
                    done = packed(doc_ids, encoded, sequence)
                    yield done
                    sequence = done.column("sequence_id")[-1].as_py() + 1
                    doc_ids, encoded, waiting = [], [], 0
        if encoded:
            yield packed(doc_ids, encoded, sequence)

    schema = PIECE + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)

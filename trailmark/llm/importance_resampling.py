"""Drawing documents that resemble a target: importance resampling on hashed words and word pairs.

A feature is a word or two neighbouring words, and belongs to the bucket that
the CRC-32 of its bytes names. Buckets that are more frequent in the target
than in the corpus have a positive gain. A document is weighed by its mean
gain, and random noise of the right shape on top of the weight makes the
highest scores a sample without replacement.

CRCs are computed for many features at once: each distinct feature of a batch
is put with those of its length into a matrix of bytes, all CRCs of a matrix
are updated column by column, and the buckets are scattered back to where the
features occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.tables import save_and_reread
from trailmark.llm.text_hashing import slices
from trailmark.operators.numbering import number_rows

SLICE_BYTES = 1 << 21
#: Longer features are few and differ in length, so a matrix for each length would hold one row.
MATRIX_LENGTH = 64
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False


@lru_cache(maxsize=1)
def crc_table() -> np.ndarray:
    """What one byte does to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def crc32_of_each(features: pa.BinaryArray) -> np.ndarray:
    """CRC-32 of every value of a binary column without nulls."""
    offsets = np.frombuffer(features.buffers()[1], np.int64)[features.offset : features.offset + len(features) + 1]
    data = np.frombuffer(features.buffers()[2], np.uint8) if features.buffers()[2] else np.zeros(0, np.uint8)
    lengths, out, table = np.diff(offsets), np.zeros(len(features), np.uint32), crc_table()
    by_length = np.argsort(lengths, kind="stable")
    borders = np.flatnonzero(np.diff(lengths[by_length], prepend=-1))
    for group in np.split(by_length, borders[1:]):
        if not len(group):
            continue
        length = int(lengths[group[0]])
        if length > MATRIX_LENGTH:
            for k in group.tolist():
                out[k] = zlib.crc32(data[offsets[k] : offsets[k + 1]])
            continue
        matrix = data[offsets[group] + np.arange(length)[:, None]]  # a row for each byte position
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = table[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[group] = ~crc
    return out


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words in each text, bucket of each word, bucket of each pair).

    Pairs run over the joined words of all texts, so one starts at every word
    but the last; those that cross from one text to the next have bucket -1.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string())])  # drops the offset of a slice
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]] if offsets[-1] else np.zeros(0, np.uint8)
    inside = IN_WORD[lower := FOLDED[data]]
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[offsets] = True
    starts = np.flatnonzero(inside & (starts_text[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (starts_text[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.diff(first), np.zeros(0, np.int32), np.zeros(0, np.int32)
    word_offsets = np.concatenate([[0], (ends - starts).cumsum()])
    buffers = [None, pa.py_buffer(word_offsets.astype(np.int64)), pa.py_buffer(lower[inside])]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    ids, distinct = words.indices.to_numpy().astype(np.int64), words.dictionary
    single = (crc32_of_each(distinct) % buckets).astype(np.int32)[ids]

    within = np.ones(len(ids) - 1, bool)
    borders = first[(first > 0) & (first < len(ids))]
    within[borders - 1] = False
    keys, where = np.unique((ids[:-1] * len(distinct) + ids[1:])[within], return_inverse=True)
    left, right = (distinct.take(pa.array(side)) for side in np.divmod(keys, len(distinct)))
    pairs = pc.binary_join_element_wise(left, right, pa.scalar(b" ", pa.large_binary()))
    double = np.full(len(ids) - 1, -1, np.int32)
    double[within] = (crc32_of_each(pairs) % buckets).astype(np.int32)[where]
    return np.diff(first), single, double


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows of `texts` (text) fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                _, single, double = feature_buckets(part.column("text"), buckets)
                counts += np.bincount(single, minlength=buckets) + np.bincount(double[double >= 0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counted = texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed shares in target and corpus, in thousandths, rounded down."""
    size = len(corpus)
    ratio = (target + 1.0) * float(corpus.sum() + size) / ((corpus + 1.0) * float(target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for each row of `docs`; weight is the mean gain rounded down, 0 without features."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # a number for each bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                n_words, single, double = feature_buckets(part.column("text"), len(shared.value))
                per_pair = np.append(np.where(double >= 0, shared.value[double], 0), 0)[: len(single)]
                total = np.concatenate([[0], (shared.value[single] + per_pair).cumsum()])
                ends = n_words.cumsum()
                n_features = n_words + np.maximum(n_words - 1, 0)
                weight = (total[ends] - total[ends - n_words]) // np.maximum(n_features, 1)
                columns = [part.column("doc_id"), *map(pa.array, (n_words, n_features, weight))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw `percent` % of the documents with `min_words` words or more, preferring those that resemble `target`.

    `docs` has doc_id and text, `target` has text. Words are runs of digits,
    letters in lower case (A to Z only) and characters beyond ASCII. Returns
    doc_id, n_features, weight, score and rank for each row of `docs`; rank is 1
    for the highest score, ties going to the smaller doc_id, and null if the
    document is not drawn. The draw depends on `seed` and the doc_ids alone.

    A null text has no words and weight 0. Repeated rows are ranked one by one.
    A row without a doc_id has no score and is not drawn. An empty target gives
    weights that only favour rare features, and an empty corpus gives no rows.
    """
    weighed = weigh(docs, bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    eligible = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    # Saved, since dealing rows to ranges reads them twice.
    scored = save_and_reread(weighed.withColumns({"score": score, "eligible": eligible}), "scores")
    numbered = number_rows(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], "place")
    drawn = numbered.agg(F.count_if("eligible")).first()[0] * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")
    return numbered.select("doc_id", "n_features", "weight", "score", rank)

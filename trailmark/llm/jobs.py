"""One function per corpus job, taking (spark, root) where root holds the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm import (
    bpe_automaton,
    embedding_dedup,
    filter_audit,
    importance_resampling,
    jaccard_join,
    neighbour_graph,
    packing,
    personal_data,
    quality_rules,
    substring_dedup,
    token_files,
)
from trailmark.llm.tables import read_documents, tokenizer_definition
from trailmark.session import fresh_workspace
from trailmark.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and report position, count and checksum of each."""
    path = fresh_workspace(spark, "token_files")
    token_files.write_token_files(read_documents(spark, root), path, tokenizer_definition(BYTE_TOKENIZER), END_ID)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens and report where each piece lies."""
    return packing.pack_documents(
        read_documents(spark, root), tokenizer_definition(WORD_TOKENIZER), END_ID, context=4096, with_ids=False
    )


def automaton_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents with the merge automaton, decode the ids, and report count and hashes of both."""
    encoded = bpe_automaton.encode_documents(read_documents(spark, root), tokenizer_definition(BYTE_TOKENIZER))
    return encoded.selectExpr("doc_id", "CAST(length(ids) / 4 AS long) AS n_tokens", "ids_sha256", "decoded_sha256")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Cut every passage of 20 words or more that occurs earlier, and report what is left of each document."""
    kept = substring_dedup.remove_repeats(read_documents(spark, root).select("doc_id", "text"), window=20)
    words = F.array_join(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), ""), " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure all documents and say which pass the quality rules."""
    judged = quality_rules.judge(read_documents(spark, root).select("doc_id", "source", "text"))
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose sets of three-word shingles are linked by a Jaccard similarity of 90 %."""
    return jaccard_join.similar_documents(read_documents(spark, root), length=3, percent=90)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows of the whole embeddings table for every fiftieth vec_id, which is the standing query set."""
    return neighbour_graph.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Where all documents hold personal data: counts and hash of the pattern finds, and all finds with the induced ones."""
    found = personal_data.find_personal_data(read_documents(spark, root).select("doc_id", "text"))
    base = F.filter("found", lambda x: x["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    hashed = F.sha2(personal_data.written(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, hashed, personal_data.written(F.col("found")).alias("spans"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from the documents of each language at every step of all their 120 orders."""
    return filter_audit.audit_filters(read_documents(spark, root), read_table(spark, root, "labels"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of all documents, preferring those whose words resemble the benchmark's texts."""
    return importance_resampling.resample(read_documents(spark, root), read_table(spark, root, "benchmark"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more, and keep one of each group."""
    return embedding_dedup.similar_vectors(read_table(spark, root, "embeddings"))

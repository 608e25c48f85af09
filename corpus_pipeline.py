"""A training corpus from raw documents: filter, deduplicate, mask and pack.

Each stage takes (spark, docs, root) and returns a DataFrame. All but the last
return the columns of `documents`; the last returns packed token sequences.
run() writes what each stage returns and reads it again for the next one, so a
lost executor costs at most part of a stage. What a stage saves on its way is
removed once its result is written.

In every stage a null or empty text is a document without words, which the
quality rules reject. Repeated rows stay repeated unless a rule removes them,
rows without a doc_id are never taken for copies, and an empty table gives an
empty result with the same columns. Where texts are alike, the smallest doc_id
stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm import jaccard_join, packing, personal_data, quality_rules, substring_dedup
from trailmark.llm.jobs import END_ID, WORD_TOKENIZER
from trailmark.llm.tables import only_last_saved, read_documents, save_and_reread, tokenizer_definition


def with_lengths(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Bring n_chars in line with the changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def reject_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return with_lengths(quality_rules.apply_rules(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by 80 % similar sets of five-word shingles."""
    return jaccard_join.one_of_each_group(docs, length=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document holds; a document may be left empty."""
    return with_lengths(substring_dedup.remove_repeats(docs, window=20), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return with_lengths(personal_data.mask_personal_data(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_definition(WORD_TOKENIZER), END_ID, context=4096)


STAGES = [
    ("quality_rules", reject_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        with only_last_saved():
            docs = save_and_reread(stage(spark, docs, root), name)
    return docs

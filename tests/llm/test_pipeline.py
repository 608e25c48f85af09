"""The corpus pipeline as a whole, on small rows made up here, and what it leaves on disk."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from trailmark.llm.jobs import END_ID, WORD_TOKENIZER
from trailmark.llm.tables import tokenizer_definition
from trailmark.session import workspace
from trailmark.sources.files import names_in

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


def test_pipeline_filters_deduplicates_masks_and_packs(spark, tmp_path):
    pick = random.Random(8)

    def text(n: int) -> str:
        return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))

    clean, passage = [text(80) for _ in range(6)], text(60)
    near = clean[0].rsplit(" ", 1)[0] + " other"
    texts = [*clean, clean[1], near, f"{text(40)} {passage}", f"{passage} {text(40)}", f"{text(30)} write to jane@example.org", "too short", None, "", "la " * 90]
    rows = [(i, x, "en", None if i % 3 else "host", len(x or ""), "clash") for i, x in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    before = set(names_in(spark, workspace(spark)))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = [f"{name}/{x}" for name in set(names_in(spark, workspace(spark))) - before for x in names_in(spark, workspace(spark, name))]
    assert len(left) == 5  # the result of each stage

    tokenizer = Tokenizer.from_str(tokenizer_definition(WORD_TOKENIZER))
    pieces: dict[int, dict[int, list[int]]] = {}
    for row in packed:
        pieces.setdefault(row.doc_id, {})[row.start] = list(row.ids)
    found = {i: [x for _, ids in sorted(parts.items()) for x in ids] for i, parts in pieces.items()}
    expected = {i: texts[i] for i in (0, 1, 2, 3, 4, 5, 8)}
    expected[9] = texts[9].removeprefix(passage)
    assert {i: found[i] for i in expected} == {i: [*tokenizer.encode(x, add_special_tokens=False).ids, END_ID] for i, x in expected.items()}
    assert set(found) == {*expected, 10} and "jane" not in tokenizer.decode(found[10])


def test_pipeline_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

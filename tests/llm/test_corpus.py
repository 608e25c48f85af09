"""Corpus operators against plain recomputation, on texts and rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailmark.llm import (
    bpe_automaton,
    jaccard_join,
    neighbour_graph,
    packing,
    personal_data,
    quality_rules,
    substring_dedup,
    token_files,
    token_rollup,
    warc_derivatives,
)
from trailmark.llm.piece_encoding import as_bytes, encoder
from trailmark.llm.tables import tokenizer_definition
from trailmark.session import fresh_workspace, workspace
from trailmark.sources.files import names_in

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, n_words string"


def made_up_texts() -> list[str | None]:
    """Unrelated texts, exact and near copies, shared passages, and odd ones."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(3000)]
    passage = " ".join(pick.choices(vocabulary, k=30))
    texts: list[str | None] = [" ".join(pick.choices(vocabulary, k=pick.randint(5, 300))) for _ in range(60)]
    for text in texts[:25]:
        words = text.split(" ")
        texts += [text, " ".join([*words[:-1], "changed"]), text.upper(), f"{passage}\n{text}"]
        words[len(words) // 2] = "other"
        texts.append("  ".join(words))
    return [*texts, None, "", " \n", "one", "one two", "one", "same " * 60, "x" * 50_000, "a\x0bb\x1cc  \n\n d", "<|endoftext|> end"]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 7 == 0 else "host", "en", "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_str(tokenizer_definition(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_pieces_encode_as_whole_texts(name):
    pick, tokenizer = random.Random(1), Tokenizer.from_str(tokenizer_definition(name))
    parts = ["a", "B", "é", "́", " ", "  ", "\n", "\n\n", "\t", "'s", "12", "Σ", "<|endoftext|>", "\x1c", "\x85", " ", "!?", "the", "字", "😀"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(3000)]
    assert encoder(tokenizer_definition(name)).encode(texts) == [as_bytes(tokenizer.encode(x, add_special_tokens=False).ids) for x in texts]
    if name == BYTES:
        coder = bpe_automaton.compiled(tokenizer_definition(name))
        encoded = coder.encode(texts)
        assert encoded == encoder(tokenizer_definition(name)).encode(texts)
        assert [coder.automaton.decode(np.frombuffer(x, "<u4")) for x in encoded] == texts


def test_token_files_round_trip(spark, docs, no_docs):
    path = fresh_workspace(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_definition(BYTES), end_id=2)
    start = 0
    for row, text in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), TEXTS, strict=True):
        assert (row.start, row.ids) == (start, [*library_ids(BYTES, text), 2])
        start += row.n_tokens
    token_files.write_token_files(no_docs, fresh_workspace(spark, "none"), tokenizer_definition(BYTES))


def test_packing_places_every_token_once(docs, no_docs):
    rows = packing.pack_documents(docs, tokenizer_definition(WORDS), end_id=2, context=64, group_tokens=3000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.start, row.ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(TEXTS):
        assert [x for _, ids in sorted(pieces[doc_id]) for x in ids] == [*library_ids(WORDS, text), 2]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0  # full, or a power of two: no padding
    assert packing.pack_documents(no_docs, tokenizer_definition(WORDS), end_id=2).count() == 0


def test_packing_balances_cost():
    rows = packing.pack(np.array([900, 800, 100, 90, 80, 70, 8]), context=1024)
    assert rows[:, 2].sum() == 2048 and set(Counter(rows[:, 3].tolist())) == {0, 1}


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80), (3, 50)])
def test_similar_documents(docs, no_docs, length, percent):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets, group = [], list(range(len(TEXTS)))
    for text in TEXTS:
        words = WORD.findall((text or "").translate(fold))
        runs = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    for _ in range(4):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, length, percent).collect()}
    assert found == {i: (len(x), group[i]) for i, x in enumerate(sets)}
    assert jaccard_join.similar_documents(no_docs, length, percent).count() == 0


def test_index_of_the_join_is_built_in_equal_portions(spark, docs):
    measured = jaccard_join.measure(docs.select("doc_id", "text", F.lit(0).cast("long").alias("text_key")), 5, 80)
    sizes = measured.agg(*(F.sum(F.size(name)) for name in jaccard_join.KEYS)).first()
    assert len(sizes) > 1 and max(sizes) < 1.5 * min(sizes)
    before = names_in(spark, workspace(spark, "shingle_sets"))
    jaccard_join.similar_documents(docs, 5, 80)
    assert names_in(spark, workspace(spark, "shingle_sets")) == before  # the keys do not stay on disk


def test_sets_are_compared_by_their_texts(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join([*words[k:], *(f"x{i}" for i in range(k))]) for k in range(4)]
    docs = spark.createDataFrame([(k, k, x) for k, x in enumerate(texts)], "doc_id long, text_key long, text string")
    sets = jaccard_join.measure(docs, 3, 80).select("doc_id", "set_id", "n_shingles", "sketch").cache()
    ids = {r.doc_id: r.set_id for r in sets.collect()}
    pairs = [(0, 1), (0, 2), (0, 3), (2, 3)]
    links = spark.createDataFrame([(ids[a], ids[b]) for a, b in pairs], "a long, b long")
    found = jaccard_join.compare(links, sets, sets.join(docs, "doc_id").select("set_id", "text"), 3, 80).collect()
    runs = [{tuple(x.split()[i : i + 3]) for i in range(58)} for x in texts]
    expected = {(ids[a], ids[b]): (len(runs[a] & runs[b]), len(runs[a] | runs[b])) for a, b in pairs}
    assert {(r.a, r.b): (r.common, r.total) for r in found} == expected and len(found) == len(pairs)


def test_only_sets_near_each_other_are_read_with_their_texts(spark, monkeypatch):
    """Long texts that share a passage and nothing else; two of them are slightly changed copies. All words are made up for the test."""
    rng = random.Random(5)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    passage = words(30)
    texts = [words(2000) + passage for _ in range(20)]
    texts.append(texts[7][:1000] + words(100) + texts[7][1100:])
    sets = [next(jaccard_join.shingle_sets(pa.array([" ".join(text)]), 5)) for text in texts]
    lists = spark.createDataFrame(
        [(k, k, 0, None, len(found)) for k, found in enumerate(sets)], "set_id long, component long, leader long, distance double, size long"
    )
    read = []
    kept = jaccard_join.save_and_reread
    monkeypatch.setattr(jaccard_join, "save_and_reread", lambda df, name: read.append(kept(df, name)) or read[-1])
    stored = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "set_id long, text string")
    links = jaccard_join.links_between_components(lists, stored, 5, 80).collect()
    assert [sorted(link) for link in links] == [[7, 20]]
    with_text = [table for table in read if "text" in str(table.schema)]
    assert [sorted(s.set_id for row in table.collect() for s in row.sets) for table in with_text] == [[7, 20]]


def test_repeated_rows_are_compared_once(spark):
    """Two similar texts, each on many rows that share a doc_id, beside a group of near copies that is not linked to either."""
    words = [f"w{i}" for i in range(100)]
    near = [" ".join([*words[:99], f"end{i}"]) for i in range(2)]
    rows = [(k, near[k]) for k in range(2)] * 800 + [(10 + i, " ".join([*words[:50], *(f"x{i}" for i in range(30)), f"y{i}"])) for i in range(300)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {(0, 0), (1, 0), *((10 + i, 10) for i in range(300))}


def test_repeated_passages(docs, no_docs):
    seen, expected = set(), {}
    for doc_id, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            key = tuple(words[at : at + 20])
            if key in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(key)
        expected[doc_id] = (len(words), sum(gone), [w for w, g in zip(words, gone, strict=True) if not g])
    for bits in (None, 12):  # a sketch that is far too small changes nothing
        kept = substring_dedup.remove_repeats(docs, window=20, cell_bits=bits)
        assert set(kept.columns) == {*docs.columns, "n_removed"}
        assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in kept.collect()} == expected
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_one_of_repeated_rows_keeps_its_text(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(1, texts[0])] * 3 + [(None, texts[1])] * 3 + [(None, texts[2]), (2, texts[2])]
    for parts in (1, 4):
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        kept = [(r.doc_id, r.text) for r in substring_dedup.remove_repeats(table).collect()]
        assert Counter(kept) == Counter([(1, texts[0]), (None, texts[1]), (2, texts[2]), (1, ""), (1, ""), *[(None, "")] * 3])


def test_personal_data(spark, docs):
    texts = ["mail a.b@c.org and +1 (555) 010-9999", "é 10.0.0.255 or 10.0.0.256", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(x.kind, x.start, x.end) for x in r.found] for r in personal_data.find_personal_data(rows).collect()}
    assert found == {0: [("email", 5, 14), ("phone", 19, 36)], 1: [("ip", 2, 12)], 2: [("card", 5, 24)], 3: [], 4: []}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert masked[0] == "mail <EMAIL> and <PHONE>" and masked[2].startswith("card <CARD>, not") and masked[3] is None


def test_patterns_lead_to_unusual_forms(spark):
    usual = [f"please call me +1 555 010 {1000 + i}" for i in range(20)]
    rows = spark.createDataFrame(list(enumerate([*usual, "please call me 0555/0109999", "we sold about 0555/0108888"])), "doc_id long, text string")
    added = [(r.doc_id, x.kind) for r in personal_data.find_personal_data(rows).collect() for x in r.found if not x.base]
    assert added == [(20, "phone")]


def test_patterns_lead_to_spaced_numbers_and_written_out_addresses(spark):
    # Numbers and addresses are made up for the test.
    usual = [f"please call me +1 555 010 {1000 + i}" for i in range(20)] + [f"or write to user{i}@host.org today" for i in range(20)]
    phones = ["555 010 9999", "(555) 010-9999", "555 / 010 / 9998"]
    emails = ["jane[at]host.org", "jane at host dot org", "joe (at) host (dot) org", "jim_at_host.org"]
    unusual = [f"please call me {x} soon" for x in phones] + [f"or write to {x} today" for x in emails]
    others = ["we sold about 555 010 7777 soon", "they looked hard at host.org today", "or write to them today", "please call me at 5 today"]
    rows = spark.createDataFrame(list(enumerate([*usual, *unusual, *others])), "doc_id long, text string")
    found = personal_data.find_personal_data(rows).where("doc_id >= 40").collect()
    added = {r.text[x.start : x.end]: x.kind for r in found for x in r.found if not x.base}
    assert added == dict.fromkeys(phones, "phone") | dict.fromkeys(emails, "email")


def test_quality_measures(docs, no_docs):
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for doc_id, text in enumerate(TEXTS):
        words, row = WORD.findall(text or ""), rows[doc_id]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert row.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert quality_rules.judge(no_docs).count() == 0


def test_boilerplate_is_removed_and_copies_are_kept(spark):
    pick = random.Random(2)
    own = [" ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(30)) for _ in range(80)]
    menu = " ".join(f"menu{i}" for i in range(40))
    texts = [f"{menu}\n{text}" for text in own] + [own[0]] * 90 + [f"{menu}\n" + " ".join(["tiny"] * 3)]
    rows = spark.createDataFrame([(i, text, "host") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality_rules.apply_rules(rows).collect()}
    assert kept == {i: own[i] if i < 80 else own[0] for i in range(170)}


def test_boilerplate_of_many_pages(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(60)]
    header, footer = (" ".join(f"{name}{i}" for i in range(15)) for name in ("aa", "zz"))
    own = [" ".join(pick.choices(words, k=30)) for _ in range(3000)]
    texts = [f"{header}\n{text}\n{footer}" for text in own] + [f"{header}\n{footer}\nlittle else"]
    rows = spark.createDataFrame([(i, text, "host", "mine") for i, text in enumerate(texts)], "doc_id long, text string, source string, n_words string")
    found = quality_rules.apply_rules(rows)
    assert found.columns == rows.columns
    failed = {r.doc_id for r in quality_rules.judge(rows).where("base_failed").collect()}
    assert {r.doc_id: (r.text, r.n_words) for r in found.collect()} == {i: (text, "mine") for i, text in enumerate(own) if i not in failed}


@pytest.mark.parametrize(("own_words", "kept"), [(10, 0), (25, 0), (45, 0), (80, 400)])
def test_pages_with_little_beside_the_menu_are_rejected(spark, own_words, kept):
    menu = " ".join(f"menu{i}" for i in range(200))
    pages = [f"{menu}\n" + " ".join(f"own{i}x{k}" if k % 9 == 0 else f"word{k}" for k in range(own_words)) for i in range(400)]
    rows = spark.createDataFrame([(i, text, "host") for i, text in enumerate(pages)], "doc_id long, text string, source string")
    assert quality_rules.judge(rows).where("kept").count() == kept


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(4).standard_normal((1500, 12)).astype(np.float32)
    vectors[1400:] = vectors[7]  # a hundred copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 12), (5100, [float("nan")] * 12)]
    found = neighbour_graph.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for row in found:
        scores = (units @ units[row.query_id]).round(12)
        scores[row.query_id] = -2
        hits += row.vec_id in np.lexsort((np.arange(1500), -scores))[:5]
        assert abs(row.score - units[row.query_id] @ units[row.vec_id]) < 1e-12
    assert len(found) == 150 and hits >= 0.9 * 150


def test_nearest_among_slightly_different_copies(spark):
    random_rows = np.random.default_rng(6)
    vectors = random_rows.standard_normal((1500, 64))
    vectors[500:] = vectors[0] * (1 + 0.005 * random_rows.standard_normal((1000, 64)))
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest(table, (F.col("vec_id") >= 500) & (F.col("vec_id") % 20 == 0)).collect()
    hits = 0
    for row in found:
        scores = units @ units[row.query_id]
        scores[row.query_id] = -2
        hits += row.vec_id in np.argsort(-scores)[:5]
    assert len(found) == 250 and hits >= 0.9 * 250


def test_rollup_counts_each_batch_once(spark, docs):
    path = fresh_workspace(spark, "rollup")
    counts = token_rollup.count_tokens(docs, tokenizer_definition(BYTES), "v1")
    assert token_rollup.commit_batch(spark, path, "load/1", token_rollup.inserts(counts))
    assert not token_rollup.commit_batch(spark, path, "load/1", token_rollup.inserts(counts))
    some = counts.where("source IS NULL")
    token_rollup.commit_batch(spark, path, "out", token_rollup.deletes(some))
    revised = counts.where("source = 'host'").withColumn("tokenizer_version", F.lit("v2"))
    token_rollup.commit_batch(spark, path, "new", token_rollup.revisions(counts.where("source = 'host'"), revised))
    expected = [len(library_ids(BYTES, text)) for i, text in enumerate(TEXTS) if i % 7]
    assert [tuple(r) for r in token_rollup.totals(spark, path).collect()] == [("host", "en", "v2", len(expected), sum(expected))]


def test_rollup_survives_a_writer_that_died_while_committing(spark, docs):
    path = fresh_workspace(spark, "rollup")
    changes = token_rollup.inserts(token_rollup.count_tokens(docs, tokenizer_definition(BYTES), "v1"))
    token_rollup.commit_batch(spark, path, "first", changes)
    before = sorted(map(str, token_rollup.totals(spark, path).collect()))
    commits = f"{path}/commits".removeprefix("file:")
    with open(f"{commits}/.batch-second-1234", "w") as half:  # what such a writer leaves
        half.write("su")
    assert sorted(map(str, token_rollup.totals(spark, path).collect())) == before
    assert token_rollup.commit_batch(spark, path, "second", changes)
    assert token_rollup.totals(spark, path).agg(F.sum("documents")).first()[0] == 2 * len(TEXTS)


def test_warc_derivatives(spark):
    page = "<html><head><title>A &amp; B</title></head><body><!-- no --><p>One <b>two</b></p><script>x()</script><p>3 &lt; 4</body>"
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Own: 1\r\n\r\n" + page.encode("latin-1")
    rows = spark.createDataFrame(
        [("<urn:uuid:1>", "http://a/", "2026-06-01T00:00:00Z", "sha1:AB", bytearray(response)), (None, None, None, None, None)],
        "record_id string, target_uri string, date string, payload_digest string, http_response binary",
    )
    records = warc_derivatives.build_derivatives(rows)
    metadata, text, *empty = records.collect()
    assert text.block == "One two\n3 < 4" and text.refers_to == metadata.refers_to == "<urn:uuid:1>" and len(empty) == 2
    assert "source-digest: sha1:AB\r\n" in metadata.block and "source-header-x-own: 1\r\n" in metadata.block and "title: A & B" in metadata.block
    path = fresh_workspace(spark, "warc")
    warc_derivatives.write_warc(records.coalesce(1), path)
    written = spark.read.text(path, wholetext=True).first().value
    assert written == "".join(r.record + "\r\n\r\n" for r in [metadata, text, *empty])
    length = int(re.search(r"Content-Length: (\d+)", text.record)[1])
    assert text.record.encode().endswith(b"\r\n\r\n" + text.block.encode()) and length == len(text.block.encode())
    assert hashlib.sha1(text.block.encode()).digest()

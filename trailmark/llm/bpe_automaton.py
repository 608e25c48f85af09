"""Byte-pair encoding by a deterministic automaton, and decoding by its labels.

The automaton reads tokens. It accepts exactly the token sequences that the
merge rules produce, so a word has one accepted path, and that path is its
encoding. It starts with one state that every byte leads back to, and each
merge (u, v) -> w adds a gadget: arc v no longer leaves the state after u, an
arc w runs beside every arc u that v could follow, and it ends in a state that
copies the one after v. The state after a token depends on that token alone.

Copied arcs are kept as references to what they copy and the merge at which
they were copied, and are written into the transition table when first
followed; the table for a vocabulary of 50,000 would otherwise hold 2.5
billion cells.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.piece_encoding import PieceEncoder, as_bytes

#: The published split pattern of byte-level tokenizers.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAC + 1), *range(0xAE, 0xFF + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class BpeAutomaton:
    """Compiled merges: `labels` are the bytes of each token, `merges` pairs of tokens and their result in order."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        self.labels = labels
        self.cut: dict[tuple[int, int], int] = {}  # (u, v): the merge that took arc v from the state after u
        self.copied: dict[int, tuple[int, int, int]] = {}  # w: (merge, u, v)
        self.table: dict[tuple[int, int], bool] = {}
        merged = {w for _, _, w in merges}
        usable = {token for token, label in labels.items() if token not in merged and len(label) == 1}
        for merge, (u, v, w) in enumerate(merges):
            if u in usable and v in usable and self.follows(u, v, merge):
                usable.add(w)
            self.cut[u, v] = merge
            self.copied[w] = (merge, u, v)
        tokens = {labels[token]: token for token in usable}
        starts = (label[:n] for label in tokens for n in range(1, len(label)))
        self.parts = dict.fromkeys(starts, -1) | tokens  # what a token starts with, and the token itself if it is one

    def follows(self, before: int, token: int, merge: int) -> bool:
        """Whether arc `token` leaves the state after `before`, once the merges below `merge` are built in."""
        while True:
            if self.cut.get((before, token), merge) < merge:
                return False
            made_before, _, last = self.copied.get(before, (-1, 0, 0))
            made_token, first, _ = self.copied.get(token, (-1, 0, 0))
            if made_before < 0 and made_token < 0:
                return True
            if made_before > made_token:
                before, merge = last, made_before  # the state was copied before this merge cut its own arc
            else:
                token, merge = first, made_token + 1  # the arc runs beside one that this very merge may cut

    def step(self, before: int, token: int) -> bool:
        """The transition table: whether `token` may come after `before` (-1 at the start of a word)."""
        allowed = self.table.get((before, token))
        if allowed is None:
            allowed = before < 0 or self.follows(before, token, len(self.copied))
            self.table[before, token] = allowed
        return allowed

    def arcs(self, word: bytes, at: int) -> list[tuple[int, int]]:
        """(end, token) for every token that the word continues with at `at`, the longest last."""
        found = []
        for end in range(at + 1, len(word) + 1):
            token = self.parts.get(word[at:end])
            if token is None:
                break
            if token >= 0:
                found.append((end, token))
        return found

    def word(self, word: bytes) -> list[int]:
        """The one path through the word, found by trying long tokens first.

        A prefix has one path too, so a position that led nowhere is left out from then on.
        """
        path, ends, dead, untried = [-1], [0], set(), [self.arcs(word, 0)]
        while ends[-1] < len(word):
            if not untried[-1]:
                dead.add(ends.pop())
                path.pop()
                untried.pop()
                continue
            end, token = untried[-1].pop()
            if end not in dead and self.step(path[-1], token):
                path.append(token)
                ends.append(end)
                untried.append(self.arcs(word, end) if end < len(word) else [])
        return path[1:]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


class AutomatonEncoder(PieceEncoder):
    """Splits texts into words and encodes each with the automaton; special tokens in a text stay whole."""

    def __init__(self, definition: str, max_words: int = 500_000):
        spec = json.loads(definition)
        letters, vocabulary = byte_letters(), spec["model"]["vocab"]
        labels = {token: bytes(letters[x] for x in text) for text, token in vocabulary.items()}
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"])
        self.automaton = BpeAutomaton(labels, [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in pairs])
        self.special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.automaton.labels |= {token: text.encode() for text, token in self.special_ids.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special_ids)) + ")") if self.special_ids else None
        self.words: dict[str, bytes] = {}
        self.max_words = max_words
        super().__init__(self.encode_pieces, self.special_ids)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [self.encode_piece(piece) for piece in pieces]

    def encode_piece(self, piece: str) -> bytes:
        if any(special in piece for special in self.special_ids):
            parts = self.special_split.split(piece)
            return b"".join(as_bytes([self.special_ids[x]]) if x in self.special_ids else self.encode_piece(x) for x in parts)
        if len(self.words) > self.max_words:
            self.words.clear()
        out = []
        for word in WORDS.findall(piece):
            ids = self.words.get(word)
            if ids is None:
                ids = self.words[word] = as_bytes(self.automaton.word(word.encode("utf-8")))
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=1)
def compiled(definition: str) -> AutomatonEncoder:
    """The automaton of a tokenizer definition, kept for the life of the Python worker."""
    return AutomatonEncoder(definition)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids, ids_sha256, decoded_sha256) for every row of `docs` (doc_id, text).

    `definition` is the text of a byte-level tokenizers file. The ids are
    binary, little-endian unsigned 32-bit; the hashes are of the ids and of the
    text decoded from them. A null text is an empty one, repeated rows are kept,
    other columns are ignored and an empty table gives no rows. Nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coder = compiled(shared.value)
            encoded = coder.encode([text or "" for text in batch.column("text").to_pylist()])
            decoded = (coder.automaton.decode(np.frombuffer(ids, "<u4")) for ids in encoded)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "ids": pa.array(encoded, pa.binary()),
                    "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in encoded],
                    "decoded_sha256": [hashlib.sha256(text.encode("utf-8")).hexdigest() for text in decoded],
                }
            )

    schema = "doc_id long, ids binary, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def decode_documents(tokens: DataFrame, definition: str) -> DataFrame:
    """(doc_id, text) from rows (doc_id, ids) as encode_documents returns them; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            automaton = compiled(shared.value).automaton
            texts = [automaton.decode(np.frombuffer(ids or b"", "<u4")) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return tokens.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")

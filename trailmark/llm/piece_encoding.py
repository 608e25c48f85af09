"""Encoding whole texts by encoding each distinct space-delimited piece once.

A byte-level tokenizer always starts a new word at a single space between two
other characters, and at a newline between two other characters. The ids of a
text are therefore the ids of its pieces, joined. Natural text repeats its
pieces, so a lookup table per Python worker replaces most of the encoding.
Texts with other white space are split only where that is safe, and texts that
hold a special token go to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import compress, count
from operator import not_

import numpy as np
from tokenizers import Tokenizer

SPACE_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
BLOCK_CHARACTERS = 1_000_000
# White space to Python but not to the tokenizers' patterns.
SEPARATOR_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")


def as_bytes(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, dtype="<u4").tobytes()


class PieceEncoder:
    """Texts to the bytes of their ids, for tokenizers that keep white space.

    `encode_pieces` gives the ids of many short strings, each on its own.
    `specials` are strings the tokenizer treats as one token wherever they occur.
    The table is emptied when it holds `max_pieces`, which bounds its memory.
    """

    def __init__(
        self, encode_pieces: Callable[[list[str]], list[bytes]], specials: Iterable[str], max_pieces: int = 1_000_000
    ):
        self.encode_pieces = encode_pieces
        self.specials = tuple(specials)
        self.max_pieces = max_pieces
        self.known: dict[str, bytes | None] = {}
        self.newline = self.whole("\n")

    def whole(self, text: str) -> bytes:
        return self.encode_pieces([text])[0] if text else b""

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, encoded in blocks of about a million characters, whose pieces are held at once."""
        out: list[bytes] = []
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= BLOCK_CHARACTERS or end == len(texts):
                out += self.encode_block(texts[start:end])
                start, size = end, 0
        return out

    def encode_block(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.max_pieces:
            self.known.clear()
        found, missing = [], []
        for text in texts:
            pieces = self.split(text)
            ids = list(map(self.known.get, pieces))
            places = list(compress(count(), map(not_, ids)))
            found.append(ids)
            missing.append((places, [pieces[i] for i in places]))
        self.learn({piece for _, pieces in missing for piece in pieces if piece not in self.known})
        for ids, (places, pieces) in zip(found, missing, strict=True):
            for i, piece in zip(places, pieces, strict=True):
                ids[i] = self.known[piece]
        return [self.join(text, ids) for text, ids in zip(texts, found, strict=True)]

    def split(self, text: str) -> list[str]:
        """Pieces of the text: one that starts with a newline follows it, any other follows a space."""
        if any(special in text for special in self.specials):
            return []
        return ("\n" + text).replace("\n", " \n").split(" ")[1:]

    def learn(self, new: set[str]) -> None:
        self.known.update(dict.fromkeys(new))  # stays None next to more white space, where neighbours decide
        words = [piece for piece in new if piece and piece == piece.strip()]
        self.known.update(zip(words, self.encode_pieces([" " + word for word in words]), strict=True))
        lines = [piece for piece in new if piece[:1] == "\n" and piece[1:] and piece[1:] == piece.strip()]
        starts = self.encode_pieces([line[1:] for line in lines])
        self.known.update((line, self.newline + ids) for line, ids in zip(lines, starts, strict=True))

    def join(self, text: str, found: list[bytes | None]) -> bytes:
        if not found:
            return self.whole(text)
        if None not in found:
            return b"".join(found)[len(self.newline) :]
        first, *rest = SPACE_BETWEEN_WORDS.split(text)
        return b"".join([self.whole(first), *(self.known.get(x) or self.whole(" " + x) for x in rest)])


class WordEncoder(PieceEncoder):
    """The same for tokenizers that drop white space, so that every word stands alone."""

    def split(self, text: str) -> list[str]:
        if any(special in text for special in (*self.specials, *SEPARATOR_CONTROLS)):
            return []
        return text.split()

    def learn(self, new: set[str]) -> None:
        pieces = list(new)
        self.known.update(zip(pieces, self.encode_pieces(pieces), strict=True))

    def join(self, text: str, found: list[bytes | None]) -> bytes:
        return b"".join(found) if found else self.whole(text)


def library_pieces(tokenizer: Tokenizer, separator: str) -> Callable[[list[str]], list[bytes]]:
    """Encode strings with the tokenizers library as if each stood alone.

    A call costs more than a short string, so strings are joined by a separator
    that always becomes one token of its own, and the ids are cut there. Strings
    that hold the separator's characters are encoded by themselves.
    """
    mark = separator.strip(" ")
    cut = tokenizer.encode(separator, add_special_tokens=False).ids

    def alone(piece: str) -> bytes:
        return as_bytes(tokenizer.encode(piece, add_special_tokens=False).ids)

    def encode(pieces: list[str]) -> list[bytes]:
        if len(pieces) < 2 or len(cut) != 1:
            return [alone(piece) for piece in pieces]
        joined = [piece for piece in pieces if piece and mark not in piece]
        texts = [separator.join(joined[at : at + 64]) for at in range(0, len(joined), 64)]
        found: list[bytes] = []
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(encoded.ids, "<u4")
            ends = (4 * np.flatnonzero(ids == cut[0])).tolist()
            data = ids.tobytes()
            found += [data[start:end] for start, end in zip([0, *[end + 4 for end in ends]], [*ends, len(data)], strict=True)]
        if len(joined) == len(pieces):
            return found
        rest = iter(found)
        return [next(rest) if piece and mark not in piece else alone(piece) for piece in pieces]

    return encode


@lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """The encoder of a tokenizer definition, kept for the life of the Python worker.

    Spark runs one task for each core, so the library's own threads are off
    unless TOKENIZERS_PARALLELISM is set: they would only contend.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    spec = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    specials = [token["content"] for token in spec["added_tokens"]]
    if drops_white_space(spec):
        return WordEncoder(library_pieces(tokenizer, " \0 "), specials)
    return PieceEncoder(library_pieces(tokenizer, "\n"), specials)


def drops_white_space(spec: dict) -> bool:
    """Whether the tokenizer discards white space; refuses kinds for which splitting at spaces is not known to be exact."""
    steps = [spec["pre_tokenizer"], *(spec["pre_tokenizer"].get("pretokenizers") or [])]
    if steps[0]["type"] == "ByteLevel" and steps[0]["use_regex"] and not steps[0]["add_prefix_space"] and spec["normalizer"] is None:
        return False
    if any(step["type"] == "Split" and step["behavior"] == "Removed" and step["invert"] for step in steps):
        return True
    raise ValueError("the tokenizer must be byte-level with its own split pattern, or drop white space")

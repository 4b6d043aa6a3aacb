"""Encodes whole text columns with a tokenizer file of the tokenizers library.

Byte-level BPE never merges across the words that its split pattern finds. For such files, texts
are cut at places where that pattern always cuts, each distinct piece is encoded once, and the ids
are put together by array look-ups. Other files encode text by text.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickboard.llm.arrays import byte_values, prefix_sums, range_hash, texts_of

#: Distinct pieces whose ids a worker keeps.
KEPT_PIECES = 1_000_000


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[int, int]:
    """Byte-level BPE writes each byte as one printable character; the others start at U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: ASCII characters that are neither letters, digits, blanks nor controls.
_MARKS = np.zeros(256, dtype=bool)
_MARKS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
#: First bytes of characters that are certainly no white space.
_SOLID = np.ones(256, dtype=bool)
_SOLID[[*range(0x21), *range(0x7F, 0xC3), 0xE1, 0xE2, 0xE3]] = False


class Encoder:
    """Encodes string columns; `encode` returns all ids end to end and the bounds of each text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not spec.get("normalizer")
            and spec["model"]["type"] == "BPE"
        )
        self.added = [x["content"] for x in spec.get("added_tokens", [])]
        self.characters = _byte_characters()
        # Hashes of known pieces in order, and where in `ids` the ids of each are.
        self.known = np.zeros(0, np.uint64)
        self.places, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        if (text[1:] if text[0] == " " else text).isalpha():
            tokens = self.tokenizer.model.tokenize(piece.decode("latin-1").translate(self.characters))
            return array("I", [t.id for t in tokens]).tobytes()
        return self._whole([text])[0]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        column = column.fill_null("")
        odd = np.zeros(len(column), dtype=bool)
        for content in self.added:
            odd |= np.asarray(pc.match_substring(column, content).cast(pa.uint8())).astype(bool)
        if self.by_piece and not odd.any():
            return self._by_piece(column)
        ids = self._whole(column.to_pylist())
        bounds = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return np.frombuffer(b"".join(ids), np.uint32), bounds

    def _by_piece(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts_of(column)
        data, bounds = texts.data, texts.bounds
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        before, here = data[:-1], data[1:]
        cut = np.ones(len(data), dtype=bool)
        cut[1:] = _LETTERS[before] & (_MARKS[here] | (here == 0x0A))
        cut[2:] |= (_LETTERS | _MARKS)[data[:-2]] & (data[1:-1] == 0x0A) & _LETTERS[data[2:]]
        cut[1:-1] |= (here[:-1] == 0x20) & _SOLID[data[2:]]
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = range_hash(prefix_sums(byte_values(data)), starts, ends) + (ends - starts).astype(np.uint64)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, keys)
        found = np.append(self.known, np.uint64(0))[at] == keys
        found &= at < len(self.known)
        offsets, lengths = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        offsets[found], lengths[found] = self.places[at[found]], self.lengths[at[found]]
        new, blob = np.flatnonzero(~found), data.tobytes()
        parts = [self._piece(blob[a:b]) for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
        lengths[new] = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        offsets[new] = len(self.ids) + np.cumsum(lengths[new]) - lengths[new]
        ids = np.append(self.ids, np.frombuffer(b"".join(parts), np.uint32))
        if len(self.known) < KEPT_PIECES:
            self.known = np.insert(self.known, at[new], keys[new])
            self.places = np.insert(self.places, at[new], offsets[new])
            self.lengths = np.insert(self.lengths, at[new], lengths[new])
            self.ids = ids
        own = lengths[which]
        done = np.append(0, np.cumsum(own))
        places = np.arange(done[-1]) + np.repeat(offsets[which] - done[:-1], own)
        return ids[places], done[np.searchsorted(starts, bounds)]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a file; it is loaded once and keeps the pieces it has seen."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def with_end(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with `end` after each text."""
    return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))

"""Finds secrets in texts by patterns and by a linear-chain conditional random field.

Patterns find credentials of known form. The random field tags every word as outside, at the
beginning of or inside a secret, from its shape, the words around it and the rest of its text. It
learns from what the patterns find in a bounded sample of documents, and from made-up secrets of
other forms that it plants there. So it adds secrets that the patterns do not know.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.arrays import WHITE_SPACE, Texts, Words, lower_ascii, slices, texts_of, word_table, words_of
from tickboard.llm.common import read_documents

KINDS = ["assign", "access", "hex", "tagged"]
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("passw", "secret", "token", "api")

#: Documents that the random field learns from at most, words in each learned stretch, and secrets
#: of one document that it learns from.
SAMPLE, STRETCH, EXAMPLES = 2500, 24, 20
FEATURES = 18
#: What stands before a planted secret; short ones always have a name.
_LEADS = ["pwd: ", "login ", "bearer ", "auth ", "credentials: ", "key ", "", "", "", ""]
_LOWER, _CAPITALS, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: The characters of planted secrets.
_ALPHABETS = [_LOWER + _CAPITALS + _DIGITS, _LOWER + _DIGITS, _CAPITALS + _DIGITS, "ABCDEF" + _DIGITS, _LOWER + _CAPITALS + _DIGITS + "+-_"]
#: Text that is no secret but may look like one: addresses, paths and long numbers.
_HARMLESS = [re.compile(p) for p in ("@", "/", "[0-9]{8}")]
OUTSIDE, BEGIN, INSIDE = range(3)
#: Features of the words from two before to one after count for a word.
AROUND = (-2, -1, 0, 1)
_TABLE = word_table(WHITE_SPACE)


def _mask(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.float32)
    table[list(characters)] = 1
    return table


_DIGIT = _mask(b"0123456789")
_UPPER = _mask(bytes(range(0x41, 0x5B)))
_LETTER = _UPPER + _mask(bytes(range(0x61, 0x7B)))
_HEXES = _mask(b"0123456789abcdef")
_SETS, _QUOTE = _mask(b"=:"), _mask(b"\"'")
_AT, _SLASH = _mask(b"@"), _mask(b"/\\")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches, in characters."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES) or len(lower) != len(text):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _features(texts: Texts, words: Words) -> np.ndarray:
    """Per word: shape, a hash class of the word itself, and how its whole text looks."""
    n = len(words.starts)
    if not n:
        return np.zeros((0, FEATURES), dtype=np.float32)

    def count(table: np.ndarray) -> np.ndarray:
        sums = np.append(np.float64(0), np.cumsum(table[texts.data], dtype=np.float64))
        return sums[words.ends] - sums[words.starts]

    size = words.ends - words.starts
    digits, letters, upper, sets, quotes, hexes = map(count, (_DIGIT, _LETTER, _UPPER, _SETS, _QUOTE, _HEXES))
    digit = _DIGIT[texts.data]
    turns = np.append(0, np.cumsum(digit[1:] != digit[:-1]))
    turns = turns[words.ends - 1] - turns[words.starts]
    random = (turns >= 5) & (letters >= 3) & (size >= 12)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    of_text = np.bincount(text, random, minlength=len(words.bounds) - 1)
    last = texts.data[words.ends - 1]
    columns = [
        np.ones(n),
        size >= 12,
        size >= 20,
        size >= 32,
        random,
        (digits > 0) & (letters > 0),
        digits + upper == size,
        hexes + quotes == size,
        (upper > 1) & (upper < letters),
        sets > 0,
        _SETS[last] > 0,
        (sets == size) | (sets > 0) & (size > 10),
        quotes > 0,
        letters == size,
        np.isin(words.hashes, _NAME_HASHES),
        of_text[text] > 1,
        count(_AT) > 0,
        count(_SLASH) > 1,
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def _hashes(words: str) -> np.ndarray:
    texts = texts_of(pa.array([words]))
    return words_of(lower_ascii(texts), _TABLE).hashes


#: Words that often name the value after them.
_NAME_HASHES = _hashes("password passwd pwd secret token key apikey api_key credential credentials auth bearer login")


#: Weights that tag every word as outside.
_OUTSIDE_ONLY = np.zeros((len(AROUND), FEATURES, 3), np.float32)
_OUTSIDE_ONLY[AROUND.index(0), 0, OUTSIDE] = 1


@dataclass(frozen=True)
class TagModel:
    """Weights per feature, place and tag, and the score of each tag after each other."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros((len(features), 3), dtype=np.float32)
        for shift, weights in zip(AROUND, self.weights):
            part = features @ weights
            if shift < 0:
                out[-shift:] += part[:shift]
            elif shift:
                out[:-shift] += part[shift:]
            else:
                out += part
        return out

    def tags(self, scores: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words not tagged as outside on the best path of each text, and their tags.

        Where a word is so surely outside that no neighbour could outweigh it, the path is cut;
        Viterbi decoding then runs over the short stretches in between.
        """
        m = self.moves
        gain = m[:, :, None] + m[None] - m[:, None, :1] - m[None, :1]
        open_ = np.flatnonzero(scores[:, OUTSIDE] - scores[:, BEGIN:].max(axis=1) <= max(float(gain.max()), 0))
        cuts = np.flatnonzero((np.diff(open_) > 1) | np.isin(open_[1:], bounds)) + 1 if len(open_) else []
        places, tags = [], []
        for stretch in np.split(open_, cuts) if len(open_) else []:
            best, back = scores[stretch[0]] + m[OUTSIDE], []
            for i in stretch[1:]:
                total = best[:, None] + m
                back.append(total.argmax(axis=0))
                best = total.max(axis=0) + scores[i]
            tag = int((best + m[:, OUTSIDE]).argmax())
            path = [tag]
            for step in reversed(back):
                path.append(int(step[path[-1]]))
            for i, tag in zip(stretch.tolist(), reversed(path)):
                if tag != OUTSIDE:
                    places.append(i)
                    tags.append(tag)
        return np.array(places, np.int64), np.array(tags, np.int64)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit_tags(features: np.ndarray, tags: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> TagModel:
    """Maximises the likelihood of tagged stretches (stretch, word, feature) by gradient steps."""
    n, length, size = features.shape
    around = np.zeros((n, length, len(AROUND), size), dtype=np.float32)
    for k, shift in enumerate(AROUND):
        a, b = max(0, -shift), length - max(0, shift)
        around[:, a:b, k] = features[:, a + shift : b + shift]
    x = around.reshape(n * length, -1)
    true = np.eye(3, dtype=np.float32)[tags]
    moves_seen = np.einsum("nti,ntj->ij", true[:, :-1], true[:, 1:])
    params = [np.zeros((x.shape[1], 3)), np.zeros((3, 3))]
    mean, square = ([np.zeros_like(p) for p in params] for _ in range(2))
    for step in range(1, rounds + 1):
        w, m = (p.astype(np.float32) for p in params)
        scores = (x @ w).reshape(n, length, 3)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + m, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(m + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        whole = _log_sum(ahead[:, -1], 1)[:, None, None]
        expected = np.exp(ahead + behind - whole)
        pairs = ahead[:, :-1, :, None] + m + (scores + behind)[:, 1:, None] - whole[..., None]
        slopes = [
            x.T @ (true - expected).astype(np.float32).reshape(-1, 3) / n - penalty * w,
            (moves_seen - np.exp(pairs).sum(axis=(0, 1))) / n - penalty * m,
        ]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            params[i] = params[i] + 0.1 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-6)
    return TagModel(params[0].reshape(len(AROUND), size, 3).astype(np.float32), params[1].astype(np.float32))


#: A text, the (start, end) of its secrets, and the places in characters around which to learn.
Example = tuple[str, list[tuple[int, int]], list[int]]


def _planted(text: str) -> Example:
    """A part of the text with a made-up secret between two of its words."""
    rng = random.Random(crc32(text.encode()))
    at = text.rfind(" ", 0, rng.randrange(len(text) + 1)) + 1
    size = rng.randint(10, 44)
    lead = rng.choice(_LEADS if size >= 16 else _LEADS[:6])
    issuer = "".join(rng.choices(_LOWER, k=3)) + "_" if rng.random() < 0.3 else ""
    value = issuer + "".join(rng.choices(rng.choice(_ALPHABETS), k=size))
    before = text[max(at - 400, 0) : at] + lead
    shown = f"{before}{value} {text[at : at + 400]}"
    known = [(a, b) for a, _, b in pattern_spans(shown)]
    return shown, sorted([*known, (len(before), len(before) + len(value))]), [len(before)]


def _byte_places(text: str, places: list[int]) -> dict[int, int]:
    """Where characters begin in the text's UTF-8 form."""
    order = sorted({0, *places})
    sizes = [len(text[a:b].encode()) for a, b in zip(order, order[1:])]
    return dict(zip(order, accumulate(sizes, initial=0)))


def _stretches(examples: list[Example]) -> Iterator[dict]:
    """Features and tags of the words around each place of each example."""
    texts = texts_of(pa.array([text for text, _, _ in examples], pa.string()))
    words = words_of(texts, _TABLE)
    features = _features(texts, words)
    for i, (text, spans, places) in enumerate(examples):
        a, b = int(words.bounds[i]), int(words.bounds[i + 1])
        if b - a < STRETCH:
            continue
        at = _byte_places(text, [*places, *(k for span in spans for k in span)])
        tags = np.zeros(b - a, dtype=np.int64)
        word = lambda k: min(int(np.searchsorted(words.ends, int(texts.bounds[i]) + at[k], side="right")), b - 1) - a
        for start, end in spans:
            first, last = word(start), int(np.searchsorted(words.starts, int(texts.bounds[i]) + at[end])) - a
            tags[first:last] = np.where(tags[first:last], tags[first:last], INSIDE)
            tags[first] = BEGIN if first == 0 or tags[first - 1] == OUTSIDE else tags[first]
        for k in places:
            low = min(max(word(k) - STRETCH // 2, 0), b - a - STRETCH)
            yield {"features": features[a + low : a + low + STRETCH].tobytes(), "tags": tags[low : low + STRETCH]}


def learn_secrets(docs: DataFrame, sample: int = SAMPLE) -> TagModel:
    """Learns from stretches of words in at most `sample` documents, chosen by a hash of the id.

    Each document gives one stretch of any place, one with a planted secret, and those around harmless
    text that looks like one and up to EXAMPLES secrets that the patterns find. Where no document is as long as a stretch, the model tags nothing.
    """

    def stretches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            examples: list[Example] = []
            for text in batch.column("text").to_pylist():
                spans = [(a, b) for a, _, b in pattern_spans(text)]
                harmless = [m.start() for p in _HARMLESS if (m := p.search(text))]
                anywhere = crc32(text.encode()) % max(len(text), 1)
                examples += [(text, spans, [anywhere, *harmless, *(a for a, _ in spans[:EXAMPLES])]), _planted(text)]
            schema = pa.schema({"features": pa.binary(), "tags": pa.list_(pa.int64())}.items())
            yield pa.RecordBatch.from_pylist(list(_stretches(examples)), schema=schema)

    chosen = docs.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")
    found = rows.mapInArrow(stretches, "features binary, tags array<long>").toPandas().sort_values("features")
    if found.empty:
        return TagModel(_OUTSIDE_ONLY, np.zeros((3, 3), np.float32))
    features = np.frombuffer(b"".join(found["features"]), np.float32).reshape(len(found), STRETCH, -1)
    return fit_tags(features, np.stack(found["tags"]))


Span = tuple[int, int, int]


def _scan(column: pa.Array, model: TagModel) -> Iterator[tuple[str, list[Span]]]:
    """Each text with its (start, kind, end) spans in order."""
    texts = texts_of(column)
    words = words_of(texts, _TABLE)
    places, tags = model.tags(model.scores(_features(texts, words)), words.bounds)
    row = np.searchsorted(words.bounds, places, side="right") - 1
    tagged: dict[int, list[list[int]]] = {}
    last = -2
    for place, tag, i in zip(places.tolist(), tags.tolist(), row.tolist()):
        own = tagged.setdefault(i, [])
        low, high = int(words.starts[place] - texts.bounds[i]), int(words.ends[place] - texts.bounds[i])
        if own and tag == INSIDE and last == place - 1:
            own[-1][1] = high
        else:
            own.append([low, high])
        last = place
    for i, text in enumerate(column.to_pylist()):
        text = text or ""
        known = pattern_spans(text)
        new = []
        if i in tagged:
            raw, done, end = text.encode(), 0, 0
            starts, reach = [a for a, _, _ in known], list(accumulate((b for _, _, b in known), max, initial=0))
            for low, high in tagged[i]:
                start = end + len(raw[done:low].decode())
                done, end = high, start + len(raw[low:high].decode())
                if reach[bisect_left(starts, end)] <= start:
                    new.append((start, 3, end))
        yield text, sorted(known + new)


def find_secrets(docs: DataFrame, model: TagModel) -> DataFrame:
    """Per document: doc_id and spans (kind, start, end) in characters, by start and kind.

    Spans of kind `tagged` come from the random field; those that touch a pattern's span are left
    out. Null texts have none; repeated rows are each scanned, other columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}.items()))
        for batch in slices(source):
            found = _scan(batch.column("text"), shared.value)
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own] for _, own in found]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, model: TagModel, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, with `mark` in place of every secret in text; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def redact(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            column = batch.column("text")
            texts = []
            for value, (text, spans) in zip(column.is_valid().to_pylist(), _scan(column, shared.value)):
                parts, done = [], 0
                for start, _, end in spans:
                    if start >= done:
                        parts += [text[done:start], mark]
                    done = max(done, end)
                texts.append("".join([*parts, text[done:]]) if value else None)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, column.type))

    return docs.mapInArrow(redact, docs.schema)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All secrets found in every document."""
    docs = read_documents(spark, folder)
    found = find_secrets(docs, learn_secrets(docs))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))

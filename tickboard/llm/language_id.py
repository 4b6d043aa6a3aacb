"""Language identification with one n-gram filter for all languages.

The filter is a Bloom filter whose slots hold one bit per language, so one look-up returns every
language that an n-gram belongs to. A text's n-grams are counted per language; the counts are
corrected for the filter's false positives, and the language with the largest share wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.arrays import Texts, lower_ascii, mix, slices, texts_of, whole_windows
from tickboard.llm.common import free_name, read_documents

UNKNOWN = "und"
#: An n-gram is this many bytes. A language keeps those with at least this share of its n-grams
#: (so at most 1 / RARE of them) and at least this part of the share they have in any language.
SIZE, RARE, PART = 4, 2e-6, 0.15
#: Slots of the filter, each with a bit for every language, and slots per n-gram.
SLOTS, PROBES = 2**22, 3


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts, with everything but letters as blanks, and their first places."""
    texts = lower_ascii(texts)
    data = np.where((texts.data >= 0x61) & (texts.data <= 0x7A) | (texts.data >= 0x80), texts.data, 0x20).astype(np.uint32)
    n = max(len(data) - SIZE + 1, 0)
    grams = np.zeros(n, dtype=np.uint32)
    for i in range(SIZE):
        grams = grams << np.uint32(8) | data[i : i + n]
    blank = (data[:n] == 0x20) & (data[1 : n + 1] == 0x20)
    at = np.flatnonzero(whole_windows(texts.bounds, SIZE, n) & ~blank)
    return grams[at], at


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    hashes = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((hashes >> np.uint64(21 * i)) & np.uint64(SLOTS - 1)).astype(np.int64) for i in range(PROBES)]


@dataclass(frozen=True)
class LanguageFilter:
    """The filter's slots, in rows of up to 64 languages, and per language its name and the share of false positives."""

    slots: np.ndarray
    names: list[str]
    wrong: np.ndarray

    @classmethod
    def of(cls, languages: dict[str, np.ndarray]) -> LanguageFilter:
        kind = next((k for k in (np.uint8, np.uint16, np.uint32) if len(languages) <= np.iinfo(k).bits), np.uint64)
        slots = np.zeros((-(-len(languages) // np.iinfo(kind).bits) or 1, SLOTS), dtype=kind)
        for i, grams in enumerate(languages.values()):
            row, bit = divmod(i, 64)
            for place in _slots(grams):
                slots[row, place] |= kind(1 << bit)
        wrong = [np.mean((slots[i // 64] >> kind(i % 64)) & kind(1)) ** PROBES for i in range(len(languages))]
        return cls(slots, list(languages), np.array(wrong))

    def shares(self, texts: Texts) -> np.ndarray:
        """Per text and language, the share of n-grams that belong to it, without false ones."""
        grams, at = _grams(texts)
        first, *others = _slots(grams)
        bits = self.slots[:, first]
        for place in others:
            bits &= self.slots[:, place]
        cuts = np.searchsorted(at, texts.bounds)
        total = np.maximum(np.diff(cuts), 1)
        out = np.zeros((len(total), len(self.names)))
        for i, wrong in enumerate(self.wrong):
            hits = np.append(0, np.cumsum((bits[i // 64] >> bits.dtype.type(i % 64)) & bits.dtype.type(1), dtype=np.int64)) if len(grams) else np.zeros(1, np.int64)
            out[:, i] = np.clip((np.diff(hits[cuts]) / total - wrong) / (1 - wrong), 0, 1)
        return out


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Learns the filter from all rows with a text and a lang; without any, it knows no language."""

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        schema = pa.schema({"lang": pa.string(), "gram": pa.int64(), "n": pa.int64()}.items())

        def merged(parts):
            grams, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            return grams, np.bincount(which, np.concatenate([p[1] for p in parts])).astype(np.int64)

        for batch in slices(source):
            texts = texts_of(batch.column("text"))
            grams, at = _grams(texts)
            lang = batch.column("lang").dictionary_encode()
            own = np.asarray(lang.indices)[np.searchsorted(texts.bounds, at, side="right") - 1]
            for i, name in enumerate(lang.dictionary.to_pylist()):
                held[name].append(np.unique(grams[own == i], return_counts=True))
                if len(held[name]) > 16:
                    held[name] = [merged(held[name])]
        for name, parts in held.items():
            grams, n = merged(parts)
            yield pa.record_batch([pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)], schema=schema)

    known = docs.where("text is not null and lang is not null").select("lang", "text")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    best = shares.groupBy("gram").agg(F.max("share").alias("best"), F.collect_list(F.struct("lang", "share")).alias("in"))
    kept = best.select("gram", "best", F.inline("in")).where((F.col("share") >= RARE) & (F.col("share") >= PART * F.col("best")))
    rows = kept.select("lang", "gram").toPandas()
    return LanguageFilter.of({name: np.asarray(own["gram"], np.uint32) for name, own in sorted(rows.groupby("lang"))})


def identify_language(docs: DataFrame, model: LanguageFilter, lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Adds the language and its score, the share of the text's n-grams that fit it, to every row.

    The language is `und` with score 0 where the text is null or has no letter, or the model knows
    no language. Ties go to the language that comes first by name. Other columns stay as they are,
    but for columns of the names given, which are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            shares = shared.value.shares(texts_of(batch.column("text")))
            letters = np.asarray(batch.column(has_letter).cast(pa.uint8())).astype(bool)
            best = shares.argmax(axis=1) if shares.shape[1] else np.zeros(len(shares), np.int64)
            names = [shared.value.names[i] if ok and shares.shape[1] else UNKNOWN for i, ok in zip(best, letters)]
            fit = np.where(letters, shares.max(axis=1, initial=0), 0.0)
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(fit)], names=[*kept, lang, score])

    kept = [c for c in docs.columns if c.lower() not in (lang.lower(), score.lower())]
    schema = docs.select(*kept).schema.add(lang, "string").add(score, "double")
    has_letter = free_name(docs, "has_letter")
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*kept, letter.alias(has_letter)).mapInArrow(run, schema)


def _remainder(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is never learned from."""
    docs = read_documents(spark, folder)
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

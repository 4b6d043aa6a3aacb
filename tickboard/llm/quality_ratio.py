"""Quality rules and an n-gram likelihood ratio, in built-in column expressions only.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials are counted over
the buckets: one over a trusted target, one over all documents, where each language weighs as much
as in the target. A document's ratio is the mean log-likelihood ratio of its n-grams; below a fixed
threshold it reads unlike the target.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.common import read_documents, settle
from tickboard.sources.tables import table_path

BUCKETS = 2**14
#: Trusted documents that are counted at most, and added to each count of both multinomials.
TRUSTED, SMOOTHING = 20_000, 5.0
#: Mean log-likelihood ratio below which a document is dropped.
LEAST_RATIO = -0.08
REPEAT = 8


def _words() -> Column:
    return F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")


def _word(word: Column, place: Column) -> Column:
    """The bucket of a word."""
    return F.xxhash64(word).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _pair(word: Column, place: Column) -> Column:
    """The bucket of a word and the next one; the last word of a text stands alone again."""
    return F.xxhash64(word, F.get("words", place + 1)).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", _words())


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, most: int = TRUSTED) -> np.ndarray:
    """Per bucket, the log of its count in trusted documents over the count expected there.

    `trusted` names documents by doc_id; a hash of the id picks `most` of them. The expected count
    is that of trusted documents that read like all documents of their language (column lang, if
    there is one). So it does not matter how common a language is, and one without trusted
    documents is not held against a text. An n-gram is not expected for its own occurrence, which
    would count against every other document of a small table.
    """
    chosen = trusted.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    language = F.xxhash64("lang") if "lang" in docs.columns else F.lit(0)
    texts = docs.select("doc_id", language.alias("language"), F.coalesce("text", F.lit("")).alias("text")).withColumn("words", _words())
    texts = texts.join(F.broadcast(chosen.withColumn("trusted", F.lit(1))), "doc_id", "left")
    counts = (
        texts.select("language", "trusted", F.explode(F.concat(F.transform("words", _word), F.transform("words", _pair))).alias("bucket"))
        .groupBy("language", "bucket")
        .agg(F.count("*").alias("all"), F.count("trusted").alias("trusted"))
    )
    counts = settle(counts, "ngram-counts")
    weights = counts.groupBy("language").agg((F.sum("trusted") / F.sum("all")).alias("weight"))
    rows = (
        counts.join(weights, "language")
        .groupBy("bucket")
        .agg(F.sum("trusted").alias("found"), F.sum((F.col("all") - 1) * F.col("weight")).alias("expected"))
        .collect()
    )
    found, expected = np.full(BUCKETS, SMOOTHING), np.full(BUCKETS, SMOOTHING)
    for bucket, n, like_all in rows:
        found[bucket] += n
        expected[bucket] += like_all
    return np.log(found) - np.log(expected)


def _repeated_words() -> tuple[Column, Column]:
    """Sorted runs, and from them the words in runs of REPEAT words that the text holds twice or more."""
    order = F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    equal = lambda a, b: F.coalesce(F.get("sorted", a)["h"] == F.get("sorted", b)["h"], F.lit(False))
    at = F.sequence(F.lit(0), F.size("sorted") - 1)
    twice = F.filter(at, lambda i: equal(i, i + 1) | (i > 0) & equal(F.greatest(i - 1, F.lit(0)), i))
    places = F.array_sort(F.transform(twice, lambda i: F.get("sorted", i)["i"]))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-REPEAT).alias("last"))
    step = lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(REPEAT))).alias("n"), i.alias("last"))
    return order, F.aggregate(places, start, step)["n"]


def text_rules(docs: DataFrame) -> DataFrame:
    """doc_id, words and the counts that the base rules need, over whole texts."""
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = _texts(docs).select(
        "doc_id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(
            F.size("words") >= REPEAT,
            F.transform(F.sequence(F.lit(1), F.size("words") - REPEAT + 1), lambda i: F.xxhash64(F.slice("words", i, REPEAT))),
        ).otherwise(F.array().cast("array<long>")).alias("runs"),
    )
    order, repeated = _repeated_words()
    distinct = F.size(F.array_distinct("runs")) == F.size("runs")
    return (
        counted.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("sorted", F.when(~distinct, order))
        .withColumn("n_repeat_words", F.when(F.col("sorted").isNull(), F.lit(0).cast("long")).otherwise(repeated))
        .drop("lines", "runs", "sorted")
    )


def judge_quality(docs: DataFrame, ratios: np.ndarray, least: float = LEAST_RATIO) -> DataFrame:
    """Per document its counts, base_failed, ratio and kept.

    A document fails the base rules with under 20 words or with over 30 % of its words in
    repeated runs; others are kept if their ratio is at least `least`. A null or empty text has
    no words and fails; its ratio is 0. Repeated rows are judged alike; other columns are ignored.
    """
    table = F.lit(ratios)
    each = F.transform("words", lambda w, i: F.get(table, _word(w, i)) + F.get(table, _pair(w, i)))
    total = F.aggregate(each, F.lit(0.0), lambda a, b: a + b)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        text_rules(docs)
        .withColumn("ratio", total / F.greatest(2 * F.size("words"), F.lit(1)))
        .drop("words")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least))
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and the verdict on every document; the target is labelled good and not toxic."""
    docs = read_documents(spark, folder)
    trusted = spark.read.parquet(table_path(folder, "labels")).where("quality = 1 and toxic = 0")
    return judge_quality(docs, likelihood_ratios(docs, trusted))

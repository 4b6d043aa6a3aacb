"""Prepares a table of documents for training: cleans it in stages and packs what is left.

Every stage takes what the one before it kept, as written to Parquet, and all but the last return
the columns of the input, whatever their names. Stages take null texts, repeated rows and empty
tables.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.common import free_name, read_documents, settle
from tickboard.llm.decontamination import find_benchmark_words
from tickboard.llm.language_id import identify_language, learn_languages
from tickboard.llm.near_duplicates import group_near_duplicates
from tickboard.llm.packing import pack
from tickboard.llm.secrets import learn_secrets, redact_secrets
from tickboard.llm.tokens import default_path
from tickboard.sources.tables import table_path


#: Benchmark items of fewer words are everyday phrases; holding one makes no document unclean.
LEAST_BENCHMARK_WORDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, languages: Collection[str] | None = None) -> DataFrame:
    """Drops documents without a language: a null text, or one without any letter.

    Where `lang` is null, it gets the predicted language. With `languages`, only documents predicted
    to be in one of them stay. If no document has a `lang`, nothing can be learned: then every
    document with a letter stays as it is.
    """
    model = learn_languages(docs)
    found, score = free_name(docs, "found_lang"), free_name(docs, "found_score")
    rows = identify_language(docs.where(F.col("text").rlike(r"\p{L}")), model, found, score)
    if not model.names:
        return rows.select(*docs.columns)
    if languages is not None:
        rows = rows.where(F.col(found).isin(*languages))
    return rows.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the least id of each group of near-duplicates, and equal rows once."""
    groups = group_near_duplicates(docs)
    first = groups.where("doc_id <=> component_id").select("doc_id").distinct()
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("first.doc_id"))
    kept = docs.alias("docs").join(first.alias("first"), same_id, "left_semi")
    key = free_name(docs, "text_key")
    return kept.withColumn(key, F.xxhash64("text")).dropDuplicates(["doc_id", key]).select(*docs.columns)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark: 10 words of an item, or a shorter item.

    Items of fewer than LEAST_BENCHMARK_WORDS words are left out.
    """
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    found = find_benchmark_words(docs, benchmark, least=LEAST_BENCHMARK_WORDS)
    hit = found.where(F.size("hit_words") > 0).select("doc_id").distinct()
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("hit.doc_id"))
    return docs.alias("docs").join(hit.alias("hit"), same_id, "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in texts by a mark; every document stays."""
    clean = redact_secrets(docs, learn_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs all documents into sequences of 1024 token ids, each of one language; see `pack` for the columns."""
    return pack(docs, default_path(), end=0, apart="lang")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("secret redaction", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over the documents in `folder`."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

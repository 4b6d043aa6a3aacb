"""Corpus operators on small made-up tables, held against plain versions or exact round trips.

All texts, and the credentials in them, are made up for the tests. The rows include nulls, empty
and repeated texts, a long text, repeated rows and extra columns.
"""

import functools
import hashlib
import os
import random
import tempfile
import zlib

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tickboard.llm import decontamination, language_id, near_duplicates, packing, quality_ratio, quality_rules, repeats, secrets, token_files
from tickboard.llm.common import KeyFilter
from tickboard.llm.substring_dedup import SuffixAutomaton, drop_repeated_passages
from tickboard.llm.suffix_dedup import drop_repeated_strings, repeated_starts
from tickboard.llm.tokens import default_path, encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, passage long"


def texts(seed: int = 5) -> list[str | None]:
    rng = random.Random(seed)
    syllables = ["lo", "ra", "Min", "té", "ku", "sha", "b", "x9", "o"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    base = [text(n) for n in (3, 60, 90, 150, 400, 3000)]
    shared = text(70)
    near = base[3].split()
    near[40] = "changed"
    return [
        None, "", "  \n\t ", "one", *base, *base[1:4], " ".join(near),
        *(f"{text(30)} {shared}\n{text(20)}" for _ in range(6)),
        "again " * 300, "the same line\n" * 40, "ab" * 400, "日本 " * 30,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr"][i % 2], None, 1, "k", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts()))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_earlier_passages_are_removed(docs, rows, empty):
    got = {r[0]: tuple(r[1:]) for r in drop_repeated_passages(docs, 20).collect()}
    assert got == brute.without_earlier_windows(rows, 20)
    assert drop_repeated_passages(empty).count() == 0


def test_automaton_finds_every_run():
    rng = random.Random(2)
    held = [[rng.choice([b"a", b"b", b"c"]) for _ in range(30)] for _ in range(8)]
    automaton = SuffixAutomaton()
    for words in held:
        automaton.add(words)
    runs = {tuple(w[i : i + 5]) for w in held for i in range(len(w) - 4)}
    asked = [rng.choice([b"a", b"b", b"c"]) for _ in range(400)]
    assert automaton.matches(asked, 5) == [i for i in range(396) if tuple(asked[i : i + 5]) in runs]


def test_repeated_strings_are_removed(docs, rows, empty):
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in drop_repeated_strings(docs, 40).collect()}
    assert got == brute.without_repeated_bytes(rows, 40)
    assert drop_repeated_strings(empty).count() == 0


def test_repeats_with_unsorted_ids_and_a_full_filter(spark, monkeypatch):
    """Made-up copies of one text, and parts of it elsewhere; the filter lets every key through."""
    monkeypatch.setattr(repeats, "KeyFilter", functools.partial(KeyFilter, bits=6))
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    whole = text(120)
    part = lambda: " ".join(whole.split()[(a := rng.randrange(60)) : a + 50])
    rows = [(i, whole) for i in range(10, 30)] + [(i, f"{text(30)} {part()} {text(30)}") for i in range(30, 60)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").coalesce(1)
    got = {r[0]: tuple(r[1:]) for r in drop_repeated_passages(docs, 20).collect()}
    assert got == brute.without_earlier_windows(rows, 20)
    rows = [(i, whole) for i in range(10, 12)] + [(60, f"{text(30)} {part()} {text(30)}")]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").coalesce(1)
    got = {r[0]: tuple(r[1:]) for r in drop_repeated_strings(docs, 100).collect()}
    assert got == brute.without_repeated_bytes(rows, 100)


def test_suffix_order_finds_repeats_with_zero_bytes():
    data = np.frombuffer(b"\0a\0a\0a\0a\0b" * 9, np.uint8)
    raw = data.tobytes()
    want = [i for i in range(len(raw) - 11) if raw.count(raw[i : i + 12]) > 1 or raw.find(raw[i : i + 12], i + 1) > 0 or raw.find(raw[i : i + 12]) < i]
    assert repeated_starts(data, np.array([0, len(data)]), 12).tolist() == want


def test_near_duplicate_groups(docs, rows, empty):
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == brute.near_duplicate_components(rows)
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_links_inside_long_lists(spark):
    """Many variants of one text, some just similar enough to a few others and to no central one."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(5000)}" for _ in range(150)]
    rows = []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(150), draw.choice([2, 3, 3, 4])):
            words[at] = f"x{i}-{at}"
        rows.append((i, " ".join(words)))
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == brute.near_duplicate_components(rows)


def test_benchmark_passages(spark, docs, rows):
    items = [(1, rows[7][1][30:200]), (2, "one"), (3, None), (4, ""), (None, "the same line"), (5, rows[14][1])]
    found = decontamination.find_benchmark_words(docs, spark.createDataFrame(items, "item_id int, text string"))
    got = {r.doc_id: (r.n_words, len(r.hit_words), r["items"]) for r in found.collect()}
    assert got == brute.benchmark_words(rows, items, 10)


def test_pieces_encode_like_whole_texts(rows):
    import pyarrow as pa

    tokenizer = Tokenizer.from_file(default_path())
    odd = ["a  b\n\nThe 's\t x", "x <|endoftext|> y", "　  word \x85\x1c.", None]
    for batch in ([t for _, t in rows], odd):
        ids, bounds = encoder(default_path()).encode(pa.array(batch, pa.string()))
        for i, text in enumerate(batch):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def _ids(text, end):
    tokenizer = Tokenizer.from_file(default_path())
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], np.uint32)


def test_token_files_give_back_what_was_written(spark, docs, rows):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ids"
    token_files.write_token_blocks(docs, path, default_path(), end=2)
    got, before = {r[0]: tuple(r[1:]) for r in token_files.read_token_blocks(spark, path).collect()}, 0
    for i, text in rows:
        ids = _ids(text, 2)
        assert got[i] == (before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)


def test_decoding_may_start_at_a_checkpoint():
    ids = np.random.default_rng(1).geometric(0.01, 600_000).astype(np.uint32)
    table = token_files.Table.of(*np.unique(ids, return_counts=True))
    block = token_files.encode_block(ids, table)
    part = token_files.STEPS * block["lanes"]
    assert (token_files.decode_block(block, len(ids), table) == ids).all()
    assert (token_files.decode_block(block, len(ids), table, 1, 2) == ids[part : 2 * part]).all()


def test_packing_holds_every_id_once(docs, rows, empty):
    pieces = packing.pack(docs, default_path(), end=0, size=128).toPandas()
    for i, text in rows:
        ids, at = _ids(text, 0), 0
        for p in pieces[pieces.doc_id == i].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    filled = pieces.groupby("sequence_id").length.sum()
    assert (filled <= 128).all() and (filled < 128).sum() <= 1
    assert packing.pack(empty, default_path(), end=0).count() == 0


def test_packing_joins_similar_documents_across_many_shards(spark, monkeypatch):
    """Made-up topics with words of their own, of which one is far larger than a shard."""
    monkeypatch.setattr(packing, "SHARD_DOCS", 100)
    rng = random.Random(3)
    names = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(4)) for _ in range(1230)]
    common, topics = names[:30], [names[i : i + 30] for i in range(30, 1230, 30)]
    topic = [i % 40 for i in range(1600)] + [0] * 400
    text = lambda words: " ".join(rng.choice(words if rng.random() < 0.6 else common) for _ in range(40))
    docs = spark.createDataFrame([(i, text(topics[t])) for i, t in enumerate(topic)], "doc_id long, text string")
    pieces = packing.pack(docs.repartition(8), default_path(), end=0).toPandas()
    shards = pieces.groupby(pieces.sequence_id // 2**32).doc_id.nunique()
    assert len(shards) >= 15 and shards.max() <= 200
    pieces["topic"] = [topic[i] for i in pieces.doc_id]
    pieces = pieces.sort_values(["sequence_id", "offset"])
    after = pieces.groupby("sequence_id").topic.shift(-1).dropna()
    assert (after == pieces.topic[after.index]).mean() >= 0.7


def test_secrets_by_pattern_and_by_tag(spark):
    key = "AKIA" + "Q7" * 8
    lines = [f'say password = "hunter{i}x99" now' for i in range(3)] + [f"id {key} é", "deadbeef" * 3, "token: abc", None, "plain words"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    model = secrets.learn_secrets(docs)
    found = {r.doc_id: [(s.kind, lines[r.doc_id][s.start : s.end]) for s in r.spans] for r in secrets.find_secrets(docs, model).collect()}
    assert found[0] == [("assign", 'password = "hunter0x99')]
    assert found[3] == [("access", key)] and found[4] == [("hex", "deadbeef" * 3)]
    assert found[5] == found[6] == found[7] == []
    hidden = {r.doc_id: r.text for r in secrets.redact_secrets(docs, model).collect()}
    assert hidden[3] == "id [secret] é" and hidden[6] is None and hidden[7] == "plain words"


def test_best_path_is_that_of_full_decoding():
    rng = np.random.default_rng(4)
    model = secrets.TagModel(np.zeros((4, 16, 3), np.float32), rng.normal(size=(3, 3)).astype(np.float32))
    scores = rng.normal(size=(60, 3)).astype(np.float32) * 3 + [4, 0, 0]
    best, back = scores[0] + model.moves[0], []
    for row in scores[1:]:
        total = best[:, None] + model.moves
        back.append(total.argmax(axis=0))
        best = total.max(axis=0) + row
    path = [int((best + model.moves[:, 0]).argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    places, tags = model.tags(scores, np.array([0, 60]))
    assert dict(zip(places.tolist(), tags.tolist())) == {i: t for i, t in enumerate(reversed(path)) if t}


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, tables, docs, empty):
    found = language_id.language_id(spark, tables).where("held_out")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97
    got = language_id.identify_language(docs, language_id.learn_languages(docs)).collect()
    assert [r.lang_pred for r in got[:3]] == ["und"] * 3 and got[0].key == "k"
    assert language_id.identify_language(empty, language_id.learn_languages(empty)).count() == 0


def test_quality_of_held_out_documents(spark, tables, docs, empty):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = quality_rules.quality_scores(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = (held[held.quality == q].score.to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() >= 0.9
    model = quality_rules.learn_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    scores = quality_rules.text_statistics(docs).select(model.score().alias("score")).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert quality_rules.text_statistics(empty).count() == 0


def test_quality_counts_and_verdicts(spark, docs, rows, empty):
    ratios = quality_ratio.likelihood_ratios(docs, docs.where("doc_id < 10"))
    got = {r.doc_id: r for r in quality_ratio.judge_quality(docs, ratios).collect()}
    for i, text in rows:
        assert (got[i].n_words, got[i].n_symbols) == (len(brute.WORD.findall(text or "")), 0)
    names = {t: i for i, t in rows}
    assert got[names["again " * 300]].n_repeat_words == 300
    assert got[names["the same line\n" * 40]].n_dup_lines == 39
    assert got[0].base_failed and not got[0].kept
    assert quality_ratio.judge_quality(empty, ratios).count() == 0


def test_clean_documents_of_a_common_language_are_kept(spark, tables):
    """French documents are there three times, but the trusted ones stay as they are."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    copies = [docs.where("lang = 'fr'").withColumn("doc_id", F.col("doc_id") + F.lit(i * 10**7)) for i in (1, 2)]
    ratios = quality_ratio.likelihood_ratios(docs.union(copies[0]).union(copies[1]), labels.where(good & (F.col("doc_id") % 2 == 0)))
    judged = quality_ratio.judge_quality(docs, ratios).select("doc_id", "base_failed", "kept").toPandas()
    held = labels.where(F.col("doc_id") % 2 == 1).withColumn("good", good).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    held = held.merge(judged[~judged.base_failed], on="doc_id")
    clean = held[held.good]
    assert clean.kept.mean() >= 0.95 and clean[clean.lang == "fr"].kept.mean() >= 0.95
    assert held[held.quality == 0].kept.mean() <= 0.5


def test_pipeline_keeps_clean_documents_once(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data = [(i, t, "en", "s", 1) for i, t in rows] + [(4, rows[4][1], "en", "s", 1)]
    spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, rows[8][1][:300])], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r[0] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    groups = brute.near_duplicate_components(rows)
    hit = brute.benchmark_words(rows, [(1, rows[8][1][:300])], 10)
    assert kept == {i for i, t in rows if t and t.strip() and groups[i][1] == i and not hit[i][1]}


def test_pipeline_keeps_documents_and_columns(spark):
    """No document has a lang, one benchmark item is a single word, and columns have names that stages could use."""
    extra = ["score", "lang_pred", "first_id", "hit_id", "_text", "_letter", "has_letter", "text_key", "found_lang", "first", "docs"]
    rng = random.Random(2)
    text = lambda: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(40))
    passage = text()
    rows = [(i, f"{text()} the", None, *(f"{c}{i}" for c in extra)) for i in range(6)] + [(6, passage, None, *extra)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {' string, '.join(extra)} string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "the"), (2, passage)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[:6]


def test_languages_are_filled_in_and_chosen(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("text rlike '[a-z]{3}'")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    found = corpus_pipeline.keep_known_languages(spark, hidden, tables)
    both = found.select("doc_id", "lang").join(docs.select("doc_id", F.col("lang").alias("truth")), "doc_id").where("truth is not null")
    assert both.count() == docs.where("lang is not null").count()
    assert both.where("lang = truth").count() >= 0.97 * both.count()
    french = corpus_pipeline.keep_known_languages(spark, hidden, tables, ["fr"])
    assert {r[0] for r in french.where("doc_id % 2 = 1").select("lang").distinct().collect()} == {"fr"}


def test_packed_sequences_hold_one_language(spark, tables):
    """Half of the documents get their language from the first stage."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("text rlike '[a-z]{3}' and lang is not null")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    found = corpus_pipeline.keep_known_languages(spark, hidden, tables).localCheckpoint()
    pieces = corpus_pipeline.pack_sequences(spark, found, tables).localCheckpoint()
    mixed = pieces.join(found.select("doc_id", "lang"), "doc_id").groupBy("sequence_id").agg(F.countDistinct("lang").alias("n"), F.sum("length").alias("ids"))
    assert found.select("lang").distinct().count() > 1
    assert mixed.where("n <> 1 or ids > 1024").count() == 0
    assert pieces.select("doc_id").distinct().count() == found.select("doc_id").distinct().count()


def test_hash_of_kept_text(spark, tables):
    from tickboard.llm.substring_dedup import substring_dedup

    source = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (n, k, hashlib.sha256(t.encode()).hexdigest()) for i, (n, k, t) in brute.without_earlier_windows(source, 50).items()}
    assert {r[0]: tuple(r[1:]) for r in substring_dedup(spark, tables).collect()} == want

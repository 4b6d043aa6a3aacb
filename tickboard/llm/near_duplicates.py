"""Groups near-duplicate documents by an inverted join over MinHash signatures.

Documents with equal shingle sets count once. Each is posted under every coordinate-value pair of
its signature. A short list of postings gives all its pairs. The members of a long one are first
held against its most central documents, those whose signatures collide most often. Pairs whose
signatures agree in too few coordinates are dropped; the rest are confirmed on the full sets, and
connected components of the confirmed links are groups.

A long list whose members are all in one group by then is done. The others may hide links between
groups. Their members are posted again under pairs of coordinates, which splits the lists, and
the sets of each split list are compared in blocks. Only links between groups come out of that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.arrays import WHITE_SPACE, lower_ascii, mix, range_hash, prefix_sums, runs_hash, slices, texts_of, word_table, words_of
from tickboard.llm.common import KeyFilter, read_documents, settle

SHINGLE, LEAST = 5, 75
#: Coordinates of a signature, and how many must agree: at a similarity of 0.75, fewer do for one
#: pair in a hundred million.
COORDINATES, MATCHES = 32, 9
#: Members of a list that is paired off whole.
SHORT = 12
#: Coordinates are split into this many groups, one less than must agree, so that two agreeing ones
#: share a group.
GROUPS = MATCHES - 1
#: Sets and shingles that are compared in one block.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 500_000
_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))
_TABLE = word_table(WHITE_SPACE)


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text in ascending order, end to end, and their bounds."""
    words = words_of(lower_ascii(texts_of(column)), _TABLE)
    sizes = np.diff(words.bounds)
    own = np.maximum(sizes - SHINGLE + 1, 0)
    starts = np.arange(own.sum()) + np.repeat(words.bounds[:-1] - (np.cumsum(own) - own), own)
    hashes = runs_hash(words.hashes, SHINGLE)[starts] if len(starts) else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(sizes)), own)
    short = np.flatnonzero((sizes > 0) & (own == 0))
    if len(short):
        whole = range_hash(prefix_sums(words.hashes), words.bounds[short], words.bounds[short + 1])
        hashes, row = np.append(hashes, whole + sizes[short].astype(np.uint64)), np.append(row, short)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(sizes) + 1))


def _signatures(texts: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and signature of every document."""

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            shingles, bounds = _shingles(batch.column("text"))
            n = np.diff(bounds)
            some = np.flatnonzero(n)
            signature = np.zeros((len(n), COORDINATES), dtype=np.int32)
            key = np.zeros(len(n), dtype=np.uint64)
            if len(some):
                for i, seed in enumerate(_SEEDS):
                    least = np.minimum.reduceat((shingles ^ seed) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32), bounds[some])
                    signature[some, i] = least.astype(np.uint32).view(np.int32)
                key[some] = mix(np.add.reduceat(mix(shingles), bounds[some]) + n[some].astype(np.uint64))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * COORDINATES), pa.array(signature.ravel()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(n), pa.array(key.view(np.int64)), flat], names=["doc_id", "n_shingles", "set_key", "signature"])

    return texts.mapInArrow(run, "doc_id long, n_shingles long, set_key long, signature array<int>")


def _postings(sets: DataFrame) -> DataFrame:
    """set_key, place and value of every coordinate that several sets share, and their number."""
    posts = sets.select("set_key", F.posexplode("signature").alias("place", "value"))
    lists = posts.groupBy("place", "value").agg(F.count("*").alias("members")).where("members > 1")
    lists = settle(lists, "posting-lists")
    shared = posts.join(lists, ["place", "value"])
    centrality = shared.groupBy("set_key").agg(F.sum(F.log2("members")).alias("weight"))
    return settle(shared.join(centrality, "set_key"), "postings")


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs a, b of sets that share a short list, or a long one of which b or a is a centre."""
    short = shared.where(F.col("members") <= SHORT).groupBy("place", "value").agg(F.array_sort(F.collect_list("set_key")).alias("keys"))
    pairs = short.select(F.posexplode("keys").alias("i", "a"), "keys").select("a", F.explode(F.slice("keys", F.col("i") + 2, SHORT)).alias("b"))

    long_ = shared.where(F.col("members") > SHORT)
    centres = long_.groupBy("place", "value").agg(
        F.max(F.struct("weight", "set_key"))["set_key"].alias("central"),
        F.max(F.struct(F.xxhash64("set_key", "place"), "set_key"))["set_key"].alias("other"),
    )
    held = long_.select("place", "value", "set_key").join(centres, ["place", "value"])
    held = held.select("set_key", F.explode(F.array("central", "other")).alias("centre")).where("set_key != centre")
    held = held.select(F.least("set_key", "centre").alias("a"), F.greatest("set_key", "centre").alias("b"))
    return pairs.unionByName(held).distinct()


def _confirmed(texts: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    side = lambda name: sets.select(F.col("set_key").alias(name), F.col("signature").alias(f"signature_{name}"), F.col("n_shingles").alias(f"n_{name}"))
    agree = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    pairs = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * F.least("n_a", "n_b") >= LEAST * F.greatest("n_a", "n_b"))
        .where(agree >= MATCHES)
        .select("a", "b")
    )
    pairs = settle(pairs, "similar-signatures")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    return _similar(pairs, _full_sets(texts, sets, wanted))


def _full_sets(texts: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """set_key and shingles of the wanted sets."""
    first = wanted.join(sets, "set_key").select("set_key", "first_doc")
    may = KeyFilter(first, "first_doc")

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(source):
            batch = batch.filter(pa.array(may.has(np.asarray(batch.column("doc_id").fill_null(0), np.int64))))
            shingles, bounds = _shingles(batch.column("text"))
            values = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
            n = np.diff(bounds)
            some = np.flatnonzero(n)
            key = np.zeros(len(n), dtype=np.uint64)
            if len(some):
                key[some] = mix(np.add.reduceat(mix(shingles), bounds[some]) + n[some].astype(np.uint64))
            yield pa.record_batch([pa.array(key.view(np.int64)), values], names=["set_key", "shingles"])

    full = texts.mapInArrow(run, "set_key long, shingles array<long>").join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"])
    return settle(full, "full-sets")


def _similar(pairs: DataFrame, full: DataFrame) -> DataFrame:
    joined = pairs.join(full.withColumnsRenamed({"set_key": "a", "shingles": "x"}), "a")
    joined = joined.join(full.withColumnsRenamed({"set_key": "b", "shingles": "y"}), "b")
    both = F.size(F.array_intersect("x", "y"))
    return joined.where(100 * both >= LEAST * (F.size("x") + F.size("y") - both)).select("a", "b")


def _similar_in_block(block: pa.Table) -> pa.Table:
    """The pairs of sets of different groups in a block that are similar enough.

    Shingles are cut to 32 bits, so counts may be off by one; the pairs are confirmed later.
    """
    lists = block.column("shingles").combine_chunks()
    values, n = np.asarray(lists.flatten()), np.asarray(pc.list_value_length(lists), dtype=np.int64)
    group, m = np.asarray(block.column("component_id")), len(n)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    several = count[column] > 1
    row, column = np.repeat(np.arange(m), n)[several], (np.cumsum(count > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((m, m), dtype=np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((m, min(width, int(column[b - 1]) - low + 1)), dtype=np.float32)
        held[row[a:b], column[a:b] - low] = 1
        both += held @ held.T
    near = 100 * (both + 1) >= LEAST * (n[:, None] + n - both - 1)
    a, b = np.nonzero(np.triu(near & (group[:, None] != group), 1))
    keys = block.column("set_key")
    return pa.table({"a": keys.take(pa.array(a)), "b": keys.take(pa.array(b))})


def _links_between(texts: DataFrame, sets: DataFrame, shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Links a, b between sets of different groups that meet in long lists only.

    `groups` has set_key, n_shingles and component_id.
    """
    several = (F.min("component_id") != F.max("component_id")).alias("several")
    held = shared.where(F.col("members") > SHORT).select("set_key", "place", "value").join(groups, "set_key")
    open_ = held.groupBy("place", "value").agg(several).where("several").drop("several")
    places = held.join(open_, ["place", "value"]).groupBy("set_key", "component_id", "n_shingles")
    places = places.agg(F.collect_list(F.struct("place", "value")).alias("places")).where(F.size("places") >= MATCHES)
    later = F.filter("places", lambda y: (y["place"] > F.col("x.place")) & (y["place"] % GROUPS == F.col("x.place") % GROUPS))
    posts = (
        places.select("*", F.explode("places").alias("x"))
        .select("set_key", "component_id", "n_shingles", "x", F.explode(later).alias("y"))
        .select("set_key", "component_id", "n_shingles", F.xxhash64("x", "y").alias("key"))
    )
    posts = settle(posts, "pair-postings")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    lists = posts.groupBy("key").agg(several, parts.alias("parts"), F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_key")).alias("who"))
    # Lists with the same members are compared once.
    lists = lists.where("several").groupBy("who", "members", "parts").agg(F.min("key").alias("key")).select("key", "parts")
    posts = settle(posts.join(lists, "key"), "open-lists")
    full = _full_sets(texts, sets, posts.select("set_key").distinct())
    short = full.select("set_key", F.transform("shingles", lambda x: F.shiftright(x, 32).cast("int")).alias("shingles"))
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    blocks = posts.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = blocks.select("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "set_key", "component_id")
    pairs = blocks.join(short, "set_key").groupBy("key", "i", "j").applyInArrow(_similar_in_block, "a long, b long")
    pairs = settle(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "similar-in-blocks")
    return _similar(pairs, full)


def components(links: DataFrame) -> DataFrame:
    """node and root, the least node it is linked with over any number of links.

    Every round hangs each node's neighbours on its least neighbour, first for greater and then
    for smaller ones, until nothing changes; long chains shrink to stars in few rounds.
    """
    edges = settle(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        least = least.select("a", F.least("a", "low").alias("low"))
        large = edges.join(least, "a").select(F.col("low").alias("a"), "b").where("a != b").distinct()
        large = settle(large.union(least.where("a != low").select(F.col("low").alias("a"), F.col("a").alias("b"))).distinct(), "links")
        up = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(up, "b").select(F.col("low").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a != b").distinct()
        small = settle(small, "links")
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            return small.select(F.col("b").alias("node"), F.col("a").alias("root"))
        edges = small


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the least doc_id it is linked with.

    Words are runs of anything but ASCII white space, with A-Z as a-z. Documents are linked where
    their sets of 5-word shingles have a similarity of at least 0.75; a text of fewer words is one
    shingle, and a null or blank text is linked with nothing. Rows that repeat an id share its
    component, other columns are ignored, and an empty table has no groups.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    signed = settle(_signatures(texts), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_doc"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("signature").alias("signature")
    )
    sets = settle(sets, "shingle-sets")
    shared = _postings(sets)
    named = sets.select("set_key", "first_doc", "n_shingles")

    def by_doc(links: DataFrame) -> DataFrame:
        links = links.join(named.select(F.col("set_key").alias("a"), F.col("first_doc").alias("first_a")), "a")
        links = links.join(named.select(F.col("set_key").alias("b"), F.col("first_doc").alias("first_b")), "b")
        return links.select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))

    def grouped(roots: DataFrame) -> DataFrame:
        group = named.join(roots, F.col("first_doc") == F.col("node"), "left")
        return group.select("set_key", "n_shingles", F.coalesce("root", "first_doc").alias("component_id"))

    roots = components(by_doc(_confirmed(texts, sets, _candidates(shared))))
    between = by_doc(_links_between(texts, sets, shared, grouped(roots)))
    roots = components(between.union(roots.select("root", "node")))
    group = grouped(roots).drop("n_shingles")
    out = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    return out.join(group, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document; its first document is kept."""
    found = group_near_duplicates(read_documents(spark, folder))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

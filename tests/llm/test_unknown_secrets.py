"""Secrets of forms that no pattern knows are found, and clean texts are left alone."""

import os
import random
import string

import pytest

from tickboard.llm import secrets


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def model(docs):
    return secrets.learn_secrets(docs)


def test_credentials_without_a_pattern_are_found(spark, docs, model):
    """The credentials are made up for the test."""
    rng = random.Random(1)
    rows = []
    for i, row in enumerate(docs.where("length(text) > 300").orderBy("doc_id").limit(60).collect()):
        value = "".join(rng.choices(string.ascii_letters + string.digits, k=20 + i % 12))
        form = ["ghp_{}", "pwd: {}", "my login is {}", "bearer {}"][i % 4].format(value)
        words = row.text.split(" ")
        text = " ".join([*words[:20], form, *words[20:]])
        start = text.index(value)
        assert all(b <= start or a >= start + len(value) for a, _, b in secrets.pattern_spans(text))
        rows.append((i, text, start, start + len(value)))
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, first int, last int"), model).collect()
    hit = [any(s.start <= rows[r.doc_id][2] and s.end >= rows[r.doc_id][3] for s in r.spans) for r in found]
    assert len(hit) == 60 and sum(hit) >= 57


def test_clean_documents_keep_their_text(docs, model):
    found = secrets.find_secrets(docs, model).where("exists(spans, s -> s.kind = 'tagged')")
    assert found.count() <= 0.002 * docs.count()


def test_places_in_bytes():
    text = "aé日b" * 3
    assert secrets._byte_places(text, [5, 2, 12]) == {k: len(text[:k].encode()) for k in (0, 2, 5, 12)}

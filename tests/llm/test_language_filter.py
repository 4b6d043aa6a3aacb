"""The language filter with many languages and oddly dealt rows, on made-up words."""

import random

import numpy as np
import pyarrow as pa

from tickboard.llm.arrays import texts_of
from tickboard.llm.language_id import _grams, identify_language, learn_languages


def test_ngrams_do_not_depend_on_neighbouring_texts():
    texts = ["", "abcdef", None, "", "xyzab", "no", ""]
    grams, at = _grams(texts_of(pa.array(texts, pa.string())))
    alone = [_grams(texts_of(pa.array([t], pa.string())))[0] for t in texts]
    assert np.concatenate(alone).tolist() == grams.tolist() and len(grams) == 5


def test_seventy_languages_in_any_order(spark):
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [["".join(rng.choice(letters) for _ in range(7)) for _ in range(20)] for _ in range(70)]
    rows = [(i, " ".join(rng.choice(words[i % 70]) for _ in range(40)), f"l{i % 70:02}") for i in range(700)]
    rows += [(1000 + i, t, None) for i, t in enumerate([None, "", "12 !", *(" ".join(w) for w in words)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = []
    for dealt in (docs.coalesce(1), docs.repartition(7, "doc_id")):
        model = learn_languages(dealt)
        found.append(sorted(identify_language(dealt, model).select("doc_id", "lang_pred", "score").collect()))
    assert found[0] == found[1]
    got = {r[0]: r[1] for r in found[0]}
    assert [got[1000 + i] for i in range(3)] == ["und"] * 3
    assert all(got[1003 + i] == f"l{i:02}" for i in range(70)) and all(got[i] == f"l{i % 70:02}" for i in range(700))

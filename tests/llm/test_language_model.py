"""Scores against counts made in plain Python."""

import math
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_documents
from workforce.llm.language_model import learn_weights, score_texts

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER)) + [None]


@pytest.mark.parametrize("order", [2, 3])
def test_counts_and_base_score(spark, order):
    docs = odd_documents()
    learned = [d for d in docs if d[0] is not None and d[0] % 3 > 0]
    counts = Counter(t for d in learned for t in tokens(d[1]))
    total, types = sum(counts.values()), len(counts)
    got = score_texts(frame(spark, docs), learn=F.col("doc_id") % 3 > 0, order=order).collect()
    want = sorted((str(d[0]), len(tokens(d[1])), sum(counts[t] > 0 for t in tokens(d[1])),
                   round(sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in tokens(d[1])), 6)) for d in docs)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}
    assert all(r.score <= 1e-9 for r in got)


def test_nothing_to_learn_from(spark):
    got = score_texts(frame(spark, odd_documents()), learn=F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens, round(r.score, 9)) for r in got} == {(0, 0, 0.0)}
    assert score_texts(frame(spark, []), learn=F.lit(True)).collect() == []


def test_chances_of_all_next_words_add_up_to_one(spark):
    # Four tenths "b", six tenths "c" after "a": scores of one-word continuations show the mixture.
    texts = ["a b"] * 40 + ["a c"] * 60 + ["a", "a b", "a c", "a a"]
    docs = frame(spark, [(i, t, "en", "web", 3, None, None) for i, t in enumerate(texts)])
    score = {r.doc_id: r.score for r in score_texts(docs, learn=F.col("doc_id") < 100).collect()}
    chance = {i: 10 ** (score[i]) for i in (100, 101, 102, 103)}
    assert chance[102] > chance[101] > chance[103] and sum(chance.values()) < 1 + 1e-9


def test_weights_favour_the_order_that_explains_the_events():
    events = pd.DataFrame({"magnitude": [3, 3, 0], "f1": [-40, -40, -8], "f2": [-4, -4, -10_000], "tokens": [50, 10, 20]})
    weights = learn_weights(events, 2, types=1_000)
    assert weights[3, 2] > 0.95 and weights[0, 2] == 0 and weights[0, 1] > 0.9
    assert abs(weights.sum(axis=1) - 1).max() < 1e-9

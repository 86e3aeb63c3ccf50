"""Classes against all pairs compared in plain Python, and signatures against exact similarity."""

import math
import random
import re
from collections import Counter

import numpy as np

from tests.llm.rows import frame, odd_documents, prose, row
from workforce.llm.near_duplicates import dart_signatures, near_duplicate_classes


def runs(text):
    words = [w for w in (re.sub(r"[\W_]+", "", w.lower()) for w in re.split(r"[ \t-\r]+", text or "")) if w]
    found = Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    return {k: 1 + math.log2(n) for k, n in found.items()}


def closure(docs, least):
    weights, parent = [(d[0], runs(d[1])) for d in docs if d[0] is not None], {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for i, (a, x) in enumerate(weights):
        for b, y in weights[:i]:
            shared = sum(min(x[k], y[k]) for k in x.keys() & y.keys())
            if shared / (sum(x.values()) + sum(y.values()) - shared) >= least:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {a: find(a) for a, _ in weights}


def test_classes_match_all_pairs(spark):
    rnd = random.Random(4)
    docs = odd_documents()
    for family in range(6):  # copies with ever more words changed, so that classes form chains
        words = prose(rnd, 150).split()
        for copy in range(12):
            docs.append(row(1_000 + family * 50 + copy, " ".join(words)))
            for _ in range(family + 1):
                words[rnd.randrange(len(words))] = "changed" + str(rnd.random())[2:]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(frame(spark, docs)).collect() if r.doc_id is not None}
    assert got == closure(docs, 0.8)


def test_empty_table(spark):
    assert near_duplicate_classes(frame(spark, [])).collect() == []


def test_signatures_agree_as_often_as_texts_are_similar():
    # Weights 1 to 3; the two texts share 60 of 100 elements, some with different weights.
    rnd = np.random.default_rng(2)
    a, b = np.arange(80, dtype=np.uint64), np.arange(20, 100, dtype=np.uint64)
    wa, wb = rnd.uniform(1, 3, 80), rnd.uniform(1, 3, 80)
    signatures = dart_signatures(np.repeat([0, 1], 80), np.concatenate([a, b]) * np.uint64(7_919), np.concatenate([wa, wb]), 2, 4_000)
    shared = np.minimum(wa[20:], wb[:60]).sum()
    assert abs((signatures[0] == signatures[1]).mean() - shared / (wa.sum() + wb.sum() - shared)) < 0.03

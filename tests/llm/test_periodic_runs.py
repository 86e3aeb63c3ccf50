"""Periodic runs against a plain search of every period."""

import hashlib
import random
import re

import numpy as np

from tests.llm.rows import frame, odd_documents, prose, row
from workforce.llm.jobs import run_summaries
from workforce.llm.periodic_runs import PRIMES, occurrences, periodic_runs


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words, least=24):
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 3 * period):
                runs.setdefault((at, end + period), period)
            at = end + 1
    return sorted((a, b - a, period) for (a, b), period in runs.items())


def plain_rest(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_documents(seed=5):
    # Made-up texts that repeat short and long stretches, some broken off or with a word changed.
    rnd = random.Random(seed)
    docs = []
    for i in range(300):
        words = []
        for _ in range(rnd.randint(1, 5)):
            part = prose(rnd, rnd.choice([1, 2, 3, 8, 9, 15, 16, 17, 40])).split() if i % 3 else rnd.choices("ab", k=rnd.randint(1, 12))
            words += (part * rnd.randint(1, 9))[:rnd.randint(1, 200)]
        if rnd.random() < 0.3:
            words[rnd.randrange(len(words))] = "odd"
        docs.append(row(1_000 + i, rnd.choice([" ", "\n", " \t "]).join(words)))
    return docs


def test_runs_against_every_period(spark):
    docs = [d for d in odd_documents() + repetitive_documents() if d[0] != 107]
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(frame(spark, docs)).collect())
    want = []
    for doc in docs:
        words = words_of(doc[1])
        runs = plain_runs(words)
        want.append((str(doc[0]), len(words), runs, plain_rest(words, runs)))
    assert sum(len(w[2]) for w in want) > 150
    assert got == sorted(want)


def test_summary_names_the_run_that_repeats_most(spark):
    texts = ["a b c " * 9, " ".join(["x y " * 13 + "x", "p q r s " * 7, "end"]), "nothing here", None,
             "k " * 24 + "m " * 24]
    docs = frame(spark, [row(i, t) for i, t in enumerate(texts)])
    got = {r.doc_id: r for r in run_summaries(docs).collect()}
    assert [tuple(got[i])[1:6] for i in range(5)] == [
        (1, 0, 27, 3, 9000), (2, 0, 27, 2, 13500), (0, None, None, None, None), (0, None, None, None, None), (2, 0, 24, 1, 24000)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (got[1].runs_sha256, got[1].collapsed_sha256) == (digest("0,27,2\n27,28,4\n"), digest("x y p q r s end"))
    assert got[3].runs_sha256 == got[3].collapsed_sha256 == digest("")


def test_a_difference_that_is_a_multiple_of_one_prime_is_still_one():
    block = np.array([[0, 0, 0, 0]])
    windows = np.array([[PRIMES[0], 0, 0, 0, 0, 1, 0, 0]])
    assert occurrences(block, windows).tolist() == [[False, True, False, False, False]]


def test_longer_runs_only(spark):
    docs = frame(spark, [row(1, "a b " * 20), row(2, "a b " * 60)])
    assert {r.doc_id: len(r.runs) for r in periodic_runs(docs, least=100).collect()} == {1: 0, 2: 1}


def test_empty_table(spark):
    assert periodic_runs(frame(spark, [])).collect() == [] and run_summaries(frame(spark, [])).collect() == []

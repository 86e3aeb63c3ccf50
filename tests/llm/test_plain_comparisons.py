"""Searches compared with slow, plain forms of the same rules."""

import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_documents, prose, row
from workforce.llm.decontamination import find_leaks, seed_rows, telling_seeds
from workforce.llm.licences import COPYRIGHT_LINE, KNOWN_TEXTS, NOTICES, SPELLINGS, scan_licences


def plain_coverage(text, item, shortest=5):
    """Share of the item's words in tiles: always the longest common run of words not used before."""
    text, item, used = list(text), list(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] is not None and text[i + n] == item[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return used / len(item)
        text[i:i + n], item[j:j + n], used = [None] * n, [False] * n, used + n


def test_leaks_against_plain_tiling(spark):
    rnd = random.Random(6)
    words = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    items = [words(rnd.randint(5, 40)) for _ in range(12)]
    texts = []
    for _ in range(60):
        # Made-up leaks: pieces of an item of all sizes, in any order, between other words.
        item = rnd.choice(items)
        cuts = sorted(rnd.sample(range(len(item) + 1), min(len(item), rnd.randint(2, 5))))
        pieces = [item[a:b] for a, b in zip(cuts, cuts[1:])]
        rnd.shuffle(pieces)
        texts.append([w for piece in pieces for w in words(rnd.randint(0, 6)) + piece])
    docs = frame(spark, [row(i, " ".join(t).upper()) for i, t in enumerate(texts)])
    bench = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    want = {(i, k): round(c, 9) for i, t in enumerate(texts) for k, item in enumerate(items)
            if set(t) & set(item) and (c := plain_coverage(t, item)) >= 0.5}
    assert 10 < len(want) < 60
    assert {(r.doc_id, r.item_id): round(r.coverage, 9) for r in find_leaks(docs, bench).collect()} == want


def test_a_common_run_alone_pairs_no_documents_with_items(spark):
    rnd = random.Random(8)
    words = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    # Made-up questions that all begin alike, as those of many benchmarks do.
    items = [f"which of the following is true of {words(30)}" for _ in range(6)]
    docs = frame(spark, [row(i, f"{words(9)} which of the following is true of {words(9)}") for i in range(50)] + [row(99, items[3][:150])])
    known = seed_rows(spark.createDataFrame([*enumerate(items)], "item_id long, text string"), 5)
    held = seed_rows(docs.select(F.col("doc_id").alias("item_id"), "text"), 5).select(F.explode("seeds").alias("seed"))
    telling = telling_seeds(known, held, 5, 0.5)
    assert held.join(telling, "seed").groupBy("item_key").count().count() == 1
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()] == [(99, 3)]


def plain_canonical(text):
    text = re.sub(r"(?:[^\w\n]|_)+", " ", text.lower())
    for old, new in SPELLINGS.items():
        text = text.replace(old, new)
    lines = [line.strip() for line in text.split("\n")]
    return [line for line in lines if line and not re.search(COPYRIGHT_LINE, line)]


def test_licences_against_plain_comparison(spark):
    rnd = random.Random(7)
    texts = {path.stem: path.read_text(encoding="utf-8") for path in KNOWN_TEXTS.glob("*.txt")}
    changed = [f(text) for text in texts.values() for f in (
        str.upper, lambda t: "Copyright (c) 2031 Nobody\n" + t.replace(",", " ;"), lambda t: t.replace("license", "licence"), lambda t: t[:-200], lambda t: t + " more")]
    notices = [f"{prose(rnd, 5)}\n{notice.lower()}\n{prose(rnd, 5)}" for notice in NOTICES]
    docs = [row(1_000 + i, text) for i, text in enumerate(changed + notices)] + odd_documents()[:40]
    known = {" ".join(plain_canonical(text)): name for text, name in [*((t, n) for n, t in texts.items()), *NOTICES.items()]}
    want = {d[0]: (known.get(" ".join(plain_canonical(d[1] or ""))), sorted({known[x] for x in plain_canonical(d[1] or "") if x in known})) for d in docs}
    assert sum(w[0] is not None for w in want.values()) >= 3 * len(texts)
    assert {r.doc_id: (r.licence, r.notices) for r in scan_licences(frame(spark, docs)).collect()} == want

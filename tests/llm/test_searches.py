"""Leaks, nearest vectors, languages, quality, licences and shards on small made-up tables."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_documents, prose, row
from workforce.llm.decontamination import find_leaks, greedy_tiles
from workforce.llm.languages import learn_languages, predict_languages
from workforce.llm.licences import KNOWN_TEXTS, scan_licences
from workforce.llm.quality import kth_largest, resample
from workforce.llm.sharding import assign_longest_first, shard_by_size
from workforce.llm import vectors as vector_search
from workforce.llm.vectors import search_vectors


def test_leaks_are_found_in_any_order_and_clean_texts_are_not(spark):
    rnd = random.Random(3)
    items = [" ".join(f"w{rnd.randrange(10**6)}" for _ in range(40)) for _ in range(5)]
    halves = items[1].split()
    docs = odd_documents() + [
        row(200, f"{prose(rnd, 50)} {items[0].upper()}! {prose(rnd, 50)}"),
        row(201, " ".join([*halves[20:], prose(rnd, 30), *halves[:20]])),
        row(202, " ".join(items[2].split()[:12])), row(203, f"{items[3]} {items[4]}"),
        row(204, "Too short!"), row(205, "far too short"), row(206, f"{prose(rnd, 9)} too short {prose(rnd, 9)}")]
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "too short"), (None, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.coverage, 2), r.tiles) for r in find_leaks(frame(spark, docs), bench).collect()}
    assert got == {(200, 0): (1, 1), (200, None): (1, 1), (201, 1): (1, 2), (203, 3): (1, 1), (203, 4): (1, 1), (204, 92): (1, 1)}
    assert find_leaks(frame(spark, []), bench).collect() == []
    assert find_leaks(frame(spark, docs), bench.limit(0)).collect() == []


def test_longest_tiles_are_marked_first():
    text, item = (np.array([ord(c) for c in s], np.uint64) for s in ("xxabcdefyyabcz", "abcdefabc"))
    assert greedy_tiles(text, item, 3) == [(2, 0, 6), (10, 6, 3)]


@pytest.mark.parametrize("block, depth", [(4_096, 64), (50, 5), (20, 1)])
def test_nearest_vectors(spark, monkeypatch, block, depth):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_search, "DEPTH", depth)
    rnd = np.random.default_rng(5)
    vectors = {i: rnd.normal(0, 1, 7).round(1) for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)}  # ties
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    odd = [(900, None), (950, [1.0, None]), (1_000, [math.nan] * 7), (1_050, [math.inf] * 7), rows[50], (None, [1.0] * 7)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * v.astype(np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, search_vectors(df, F.col("vec_id") % 50 == 0).collect())) == sorted(want)
    assert len(search_vectors(df.where("vec_id < 3"), F.col("vec_id") == 0).collect()) == 2
    assert search_vectors(df.limit(0), F.col("vec_id") == 0).collect() == []


def test_few_blocks_are_searched_again(spark):
    rnd = np.random.default_rng(6)
    rows = spark.createDataFrame([(i, rnd.integers(-99, 99, 32).tolist(), i % 8) for i in range(16_000)], "id long, values array<long>, block int")
    rows = rows.withColumn("cutoff", F.lit(0).cast("long"))
    asked = rows.where("id % 50 = 0").withColumn("part", F.lit(0))
    reported = vector_search.report_leaders(asked, vector_search.pack(rows, "block").drop("cutoffs"), 8, 5, 2)
    assert vector_search.open_blocks(reported, 5).count() < 0.2 * 320 * 8


def test_matrices_of_queries_and_vectors_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELLS", 3)
    rows = spark.createDataFrame([(i, [i % 7, i % 5], i % 8) for i in range(400)], "id long, values array<long>, block int")
    rows = rows.withColumn("cutoff", F.lit(0).cast("long"))
    asked = rows.where("id % 50 = 0").withColumn("part", F.lit(0))
    reported = vector_search.report_leaders(asked, vector_search.pack(rows, "block").drop("cutoffs"), 8, 5, 2)
    assert reported.select("query_id", "block").distinct().count() == 8 * 8
    reported.collect()
    assert "Broadcast" not in reported._jdf.queryExecution().executedPlan().toString()


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(8)
    docs = [row(i, prose(rnd, rnd.randint(3, 80), lang), lang) for i, lang in enumerate(["en", "fr"] * 300)] + odd_documents()[-14:]
    df = frame(spark, docs)
    model = learn_languages(df, F.col("doc_id") % 5 != 0)
    got = {r.doc_id: r for r in predict_languages(df, model).collect()}
    held = [d for d in docs[:600] if d[0] % 5 == 0]
    assert sum(got[d[0]].lang_pred == d[2] for d in held) >= 0.97 * len(held)
    assert {(got[i].lang_pred, got[i].score) for i in (100, 101, 102, 103)} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = learn_languages(df.limit(0), F.lit(True))
    assert {r.lang_pred for r in predict_languages(df, nothing).collect()} == {"und"}


def test_languages_of_long_texts_only_are_learned(spark):
    rnd = random.Random(6)
    docs = [row(i, prose(rnd, 40), "en") for i in range(300)]
    docs += [row(1_000 + i, f"{prose(rnd, 60, 'fr')} " * 80, "fr") for i in range(300)]
    assert min(len(d[1]) for d in docs[300:]) > 20_000
    df = frame(spark, docs)
    got = predict_languages(df, learn_languages(df, F.lit(True))).where("doc_id >= 1000").collect()
    assert [r.lang_pred for r in got] == ["fr"] * 300


def test_resampling_drops_what_the_target_never_says(spark):
    rnd = random.Random(6)
    good = [row(i, prose(rnd, 60)) for i in range(300)]
    shouting = [row(1_000 + i, " ".join(w.upper() + "!!" for w in prose(rnd, 60).split())) for i in range(60)]
    df = frame(spark, good + shouting + [row(2_000, None), row(2_001, " "), good[0]])
    target = df.where("doc_id < 150").select("doc_id")
    kept = [r.doc_id for r in resample(df, target).where("selected").collect()]
    assert sorted(kept) == sorted([*range(300), 0])
    assert resample(df, target, k=25).where("selected").count() in (25, 26)  # a repeated row may tie
    assert resample(df.limit(0), target).collect() == []


@pytest.mark.parametrize("k, want", [(1, 2**60), (2, 4_097), (3, 4_096), (5, 4_096), (7, 0), (8, None)])
def test_kth_largest(spark, k, want):
    df = spark.createDataFrame([(x,) for x in (4_096, 0, 4_097, 5, 2**60, 4_096, 4_096)], "x long")
    assert kth_largest(df, "x", k) == want


def test_licences(spark):
    mit = (KNOWN_TEXTS / "MIT.txt").read_text()
    changed = mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "1999 Somebody").replace("\n", "  \n").replace("LICENSE", "LICENCE")
    docs = odd_documents() + [row(300, changed), row(301, mit + "more"), row(302, "text\nReleased under the MIT licence\nmore"), row(303, mit)]
    got = {r.doc_id: (r.licence, r.notices) for r in scan_licences(frame(spark, docs)).collect()}
    assert (got[300], got[303]) == (("MIT", []), ("MIT", []))
    assert (got[301], got[302], got[100]) == ((None, []), (None, ["MIT"]), (None, []))


def test_shards(spark):
    docs = odd_documents() + [row(400 + i, "the same") for i in range(50)]
    rows = shard_by_size(frame(spark, docs), shards=4, cell_rows=7).collect()
    places, groups = defaultdict(list), defaultdict(set)
    text = {d[0]: d[1] or "" for d in docs}
    for r in rows:
        places[r.shard].append(r.slot)
        groups[text[r.doc_id]].add(r.shard)
        assert (r.size, r.text_crc32) == (len(text[r.doc_id].encode()) + 16, zlib.crc32(text[r.doc_id].encode()))
    assert len(rows) == len(docs) and all(len(s) == 1 for s in groups.values())
    assert all(sorted(s) == list(range(len(s))) for s in places.values())
    assert shard_by_size(frame(spark, [])).collect() == []


def test_longest_first():
    assert assign_longest_first([(1, 5), (2, 4), (3, 3), (4, 3), (5, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}

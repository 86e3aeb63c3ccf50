"""Removed bytes against every string looked up in plain Python."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_documents, prose, row
from workforce.llm.jobs import document_remainders
from workforce.llm.passages import find_passages
from workforce.llm.repeats import documents_without_repeats, find_repeats, remove_repeats
from workforce.llm.tables import whole_text


def remaining(docs, length):
    data = [(d[0], (d[1] or "").encode()) for d in docs]
    strings = Counter(x[i:i + length] for _, x in data for i in range(len(x) - length + 1))
    out = []
    for doc_id, x in data:
        gone = bytearray(len(x))
        for i in range(len(x) - length + 1):
            if strings[x[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        out.append((str(doc_id), len(x), bytes(b for b, g in zip(x, gone) if not g), sum(part != "" for part in gone.decode().split("\0"))))
    return sorted(out)


def passages(seed=9):
    rnd = random.Random(seed)
    shared = [prose(rnd, n) for n in (70, 90, 120, 300)]
    return odd_documents() + [row(500 + i, " ".join([prose(rnd, rnd.randint(0, 60)), shared[i % 4], prose(rnd, rnd.randint(0, 60))]))
                              for i in range(40)]


def test_remaining_bytes(spark):
    docs = [d for d in passages() if len(d[1] or "") < 8_000]
    got = sorted((str(r.doc_id), r.n_bytes, bytes(r.kept), len(r.spans)) for r in remove_repeats(frame(spark, docs)).collect())
    assert got == remaining(docs, 400)


def test_anchors_with_many_pieces_are_split(spark):
    docs = [d for d in passages() if len(d[1] or "") < 8_000]
    keyed = frame(spark, docs).select(F.xxhash64("doc_id", "text").alias("key"), whole_text().cast("binary").alias("data"))
    starts = lambda rows: {(r.key, s) for r in rows for s in range(r.start, r.start + r.starts)}
    assert starts(find_repeats(keyed, chunk_pieces=8).collect()) == starts(find_repeats(keyed).collect())


def test_documents_keep_their_columns(spark):
    docs = frame(spark, passages())
    cut = documents_without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert [r.text for r in cut.where("doc_id = 100").collect()] == [None]


def test_passages_of_over_50_words_are_cut(spark):
    rnd = random.Random(4)
    words = lambda n: [f"{rnd.choice('abcdefgh')}{rnd.choice('aeiou')}" for _ in range(n)]
    long, short = words(51), words(50)
    around = [[prose(rnd, 30) for _ in range(2)] for _ in range(5)]
    middles = [" ".join(long), " ".join(long).capitalize() + ".", "\n".join(long), " ".join(short), " ".join(short)]
    docs = [row(i, f"{a} é{i} {middle} {i} {b}") for i, ((a, b), middle) in enumerate(zip(around, middles))]
    texts = {r.doc_id: r.text for r in documents_without_repeats(frame(spark, docs)).collect()}
    assert [texts[i] for i in range(3)] == [f"{a} é{i}  {i} {b}" for i, (a, b) in enumerate(around[:3])]
    assert [texts[i] for i in (3, 4)] == [docs[3][1], docs[4][1]]


def test_short_passages_are_told_but_stay(spark, tmp_path):
    rnd = random.Random(8)
    words = lambda n: " ".join(f"{rnd.choice('abcdefgh')}{rnd.choice('aeiou')}" for _ in range(n))
    long, short, string = words(51), words(50), "x" + prose(rnd, 90)
    middles = [long, long, short, short, string, string, f"{long} 6 {string}", ""]
    docs = [row(i, f"{prose(rnd, 30)} é{i} {middle} {i} {prose(rnd, 30)}") for i, middle in enumerate(middles)] + [row(8, None)]
    frame(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_removed > 0, r.n_passages, r.passage_bytes) for r in document_remainders(spark, str(tmp_path)).collect()}
    one, other = len(long), len(string)
    assert one < 400 < other
    assert got == {0: (False, 1, one), 1: (False, 1, one), 2: (False, 0, 0), 3: (False, 0, 0), 4: (True, 1, other),
                   5: (True, 1, other), 6: (True, 2, one + other), 7: (False, 0, 0), 8: (False, 0, 0)}


def test_passages_against_every_run_of_words(spark):
    docs = [(i, d[1]) for i, d in enumerate(passages()) if d[1] and len(d[1]) < 8_000]
    plain = {i: [(re.sub(r"[\W_]+", "", m[0].lower()), *m.span()) for m in re.finditer(r"[^ \t-\r]+", text)] for i, text in docs}
    plain = {i: [w for w in found if w[0]] for i, found in plain.items()}
    runs = [(tuple(w[0] for w in found[k:k + 51]), i, found[k][1], found[k + 50][2]) for i, found in plain.items() for k in range(len(found) - 50)]
    seen = Counter(r[0] for r in runs)
    expected = {(i, at) for run, i, a, b in runs if seen[run] > 1 for at in range(a, b)}
    keyed = spark.createDataFrame(docs, "key long, text string")
    assert expected and {(r.key, at) for r in find_passages(keyed).collect() for at in range(r.start, r.start + r.size)} == expected


def test_a_common_passage_costs_in_proportion_to_its_documents(spark):
    rnd = random.Random(5)
    shared = prose(rnd, 200)
    docs = [(i, f"{prose(rnd, 60)} {shared} {prose(rnd, 60)}") for i in range(80)]
    rows = [find_passages(spark.createDataFrame(docs[:n], "key long, text string")).count() for n in (20, 40, 80)]
    assert rows[1] < 2.2 * rows[0] and rows[2] < 2.2 * rows[1]


def test_a_line_said_over_and_over_makes_no_more_rows(spark):
    rnd = random.Random(6)
    ends = [(prose(rnd, 60), prose(rnd, 60)) for _ in range(10)]
    for find, data in ((find_repeats, F.col("text").cast("binary").alias("data")), (find_passages, F.col("text"))):
        found = {}
        for times in (100, 400):
            docs = spark.createDataFrame([(i, f"{a} {'so it is ' * times}{b}") for i, (a, b) in enumerate(ends)], "key long, text string")
            found[times] = find(docs.select("key", data)).count()
        assert 0 < found[400] <= found[100] + len(ends)


def test_columns_named_like_those_used_inside(spark):
    docs = frame(spark, passages())
    extra = docs.withColumn("_repeats", F.lit("a")).withColumn("_Repeat_key", F.lit(1))
    cut = documents_without_repeats(extra)
    assert cut.columns == extra.columns
    plain = documents_without_repeats(docs)
    assert cut.select(docs.columns).exceptAll(plain).count() == 0 == plain.exceptAll(cut.select(docs.columns)).count()


def test_empty_table(spark):
    assert remove_repeats(frame(spark, [])).collect() == []

"""The pipeline's stages keep clean documents and act on the others."""

import random

import corpus_pipeline
from tests.llm.rows import SCHEMA, odd_documents, prose, row


def test_stages(spark, tmp_path):
    rnd = random.Random(2)
    item = " ".join(f"q{rnd.randrange(10**6)}" for _ in range(30))
    clean = [row(10_000 + i, prose(rnd, 80)) for i in range(80)]
    docs = odd_documents() + clean + [row(20_000, f"{prose(rnd, 40)} {item} {prose(rnd, 40)}"), row(20_001, clean[5][1] + " end")]
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(d[0], 1, 0) for d in clean], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert {d[0] for d in clean} <= set(got)
    assert not {20_000, 20_001, 100, 101, 102, 103, 105, 106} & set(got)
    assert len([i for i in got if i is not None]) == len({i for i in got if i is not None})


def test_missing_and_shared_ids(spark, tmp_path):
    rnd = random.Random(3)
    item = " ".join(f"q{rnd.randrange(10**6)}" for _ in range(30))
    text = [prose(rnd, 80) for _ in range(4)]
    docs = [row(None, text[0]), row(None, f"{text[0]} end"), row(None, f"{text[1]} {item}"), row(7, text[2]), row(7, text[3]), row(7, text[3])]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(7, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([*docs, row(None, "?!")], SCHEMA)
    good = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert "?!" not in [r.text for r in good.collect()]
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.where("text <> '?!'"), str(tmp_path))
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_benchmark_leaks(spark, single, str(tmp_path)).collect()]
    assert sorted(i or 0 for i, _ in left) == [0, 7, 7]
    assert {t for i, t in left if i} == {text[2], text[3]}


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("benchmark", "item_id long, text string"), ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

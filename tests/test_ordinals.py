"""Bucketed numbering equals Spark's window functions, including for one very large group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from workforce.operators import ordinals
from workforce.operators.ordinals import consecutive_ids, number_rows, prefix_max, rank_rows

WANT = ("row_number", "rank", "dense_rank", "ntile", "percent_rank", "cume_dist")


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: group 'hot' holds most of them, with many ties on v; NULL group and NULL v too.
    rows = []
    for i in range(3000):
        g = "hot" if i % 10 else ["a", "b", None][i % 3]
        v = None if i % 97 == 0 else (i * 7919) % 41
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id long, g string, v int")


@pytest.mark.parametrize("buckets", [3, 16])
def test_rank_rows_spread_equals_windows(spark, skewed, buckets):
    got = rank_rows(skewed, ["g"], ["v"], ["id"], want=WANT, ntiles=5, buckets=buckets)
    total = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), "id")
    ties = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first())
    ref = skewed.select("*", F.row_number().over(total).alias("row_number"), F.rank().over(ties).alias("rank"),
                        F.dense_rank().over(ties).alias("dense_rank"), F.ntile(5).over(total).alias("ntile"),
                        F.percent_rank().over(ties).alias("percent_rank"),
                        F.cume_dist().over(ties).alias("cume_dist"))
    cols = ref.columns
    assert got.select(cols).exceptAll(ref).count() == 0
    assert ref.exceptAll(got.select(cols)).count() == 0


def test_numbers_do_not_depend_on_buckets(spark, skewed):
    a = number_rows(skewed, ["g"], ["v", "id"], size_col="m", buckets=1)
    b = number_rows(skewed, ["g"], ["v", "id"], size_col="m", buckets=5)
    assert a.exceptAll(b.select(a.columns)).count() == 0


def test_consecutive_ids_do_not_depend_on_partitioning(spark, skewed):
    a = consecutive_ids(skewed.repartition(3), ["id"], 100, buckets=4)
    b = consecutive_ids(skewed.repartition(11), ["id"], 100)
    assert a.exceptAll(b.select(a.columns)).count() == 0
    ids = sorted(r["new_id"] for r in a.collect())
    assert ids == list(range(101, 101 + skewed.count()))


def test_prefix_max_spread_equals_window(spark, skewed):
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    ref = skewed.withColumn("pm", F.max("v").over(w))
    got = prefix_max(skewed, ["id"], "v", "pm", buckets=6)
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_prefix_max_within_partitions(spark, skewed):
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    ref = skewed.withColumn("pm", F.max("v").over(w))
    got = prefix_max(skewed, ["id"], "v", "pm", partition_by=["g"], buckets=6)
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_prefix_max_of_wanted_rows_counts_all_rows(spark, skewed):
    rows = skewed.withColumn("asks", F.col("id") % 3 == 0)
    ref = rows.withColumn("pm", F.max("v").over(Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1))).where("asks")
    got = prefix_max(rows, ["id"], "v", "pm", partition_by=["g"], buckets=6, wanted="asks")
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_ntile_with_fewer_rows_than_buckets(spark):
    df = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "id long, g string")
    got = rank_rows(df, ["g"], ["id"], [], want=("ntile",), ntiles=4, buckets=2)
    assert sorted((r["id"], r["ntile"]) for r in got.collect()) == [(1, 1), (2, 2), (3, 1)]


def test_numbering_without_groups_shuffles_rows_once(spark, skewed, monkeypatch):
    plans, original = [], ordinals.materialize

    def seen(rows, label):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original(rows, label)

    monkeypatch.setattr(ordinals, "materialize", seen)
    got = number_rows(skewed, [], ["v", "id"], buckets=7)
    assert plans[0].count("Exchange") == 1
    want = skewed.select("*", F.row_number().over(Window.orderBy(F.col("v").asc_nulls_first(), "id")).cast("long").alias("row_number"))
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()

"""Outer joins that spread hot keys equal the plain ones, and other jobs split hot keys."""

import pytest
from pyspark.sql import functions as F

from workforce.operators import joins, ordinals
from workforce.operators.integrity import check_foreign_keys
from workforce.operators.joins import full_join, left_join
from workforce.operators.rankings import basic_salary_percentile_cont, basic_salary_percentile_disc
from workforce.operators.reports import payroll_roster
from workforce.schemas import SCHEMAS


@pytest.fixture(scope="module")
def sides(spark):
    # Made-up sides where key 7 holds most rows of both, key 9 stands on one side only, and some keys are NULL.
    left = spark.range(0, 400).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).when(F.col("id") % 3 == 1, F.lit(7)).when(F.col("id") % 7 > 0, F.lit(9)).alias("lk"),
        F.col("id").alias("lv"))
    right = spark.range(0, 200).select(
        F.when(F.col("id") % 4 == 0, F.col("id") + 2).when(F.col("id") % 5 > 0, F.lit(7)).alias("rk"), F.col("id").alias("rv"))
    return left, right


@pytest.mark.parametrize("join, kind", [(left_join, "left"), (full_join, "full")])
def test_equal_to_plain_join(sides, join, kind):
    left, right = sides
    got, want = join(left, right, "lk", "rk"), left.join(right, left.lk == right.rk, kind)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("most", [1, 10, 60, 150])
@pytest.mark.parametrize("join, kind", [(left_join, "left"), (full_join, "full")])
def test_equal_to_plain_join_with_hot_keys(sides, join, kind, most, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", most)
    left, right = sides
    for a, b in ((left, right), (left, right.limit(0)), (left.limit(0), right)):
        got, want = join(a, b, "lk", "rk"), a.join(b, a.lk == b.rk, kind)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hot_keys_are_cut_on_both_sides(sides):
    left, right = sides
    # Key 7 has 133 and 121 rows, key 9 about 114 on the left, NULL the rest.
    found = {r["_key"]: (r["_left"], r["_right"], r["_met"]) for r in joins.hot_keys(left.select("lk"), right.select("rk"), 50).collect()}
    assert found == {7: (3, 3, True), 9: (3, 1, False)}


def test_full_join_reads_each_side_once(spark, sides, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 50)
    stored = []
    for side in sides:
        path = str(tmp_path / side.columns[0])
        side.write.parquet(path)
        stored.append(spark.read.parquet(path))
    plan = full_join(*stored, "lk", "rk")._jdf.queryExecution().executedPlan().toString()
    assert [plan.count(f"FileScan parquet [{key}#") for key in ("lk", "rk")] == [1, 1]


@pytest.fixture
def small_thresholds(spark):
    """Thresholds under which small tables are joined as large ones are."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k) for k in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def hot_pay_rows(spark):
    # Six tenths of the pay rows belong to employee 7.
    return spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("salary_id"), F.when(F.col("id") % 10 < 6, 7).otherwise(F.col("id") % 200).cast("long").alias("employee_id"),
        *[(F.col("id") % 5_000 + 1).cast("decimal(19,4)").alias(f.name) for f in SCHEMAS["salary_sheet"].fields[2:]])


def is_split(rows):
    return "skew=true" in rows._jdf.queryExecution().executedPlan().toString()


def test_hot_employee_is_split_when_pay_rows_join(spark, small_thresholds, hot_pay_rows):
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    emp = make("employees", [(i, "F", "L", None, None, None, "m", None, None) for i in range(200)])
    rec = make("recruitment_info", [(i, i, 1, 1, 1, None) for i in range(200)])
    dept, desig = make("departments", [(1, "D", None)]), make("designations", [(1, "T", None)])
    roster = payroll_roster(emp, rec, dept, desig, hot_pay_rows)
    assert len(roster.collect()) == 60_000 and is_split(roster)


@pytest.mark.parametrize("percentile", [basic_salary_percentile_cont, basic_salary_percentile_disc])
def test_hot_employee_is_split_for_percentiles(small_thresholds, hot_pay_rows, percentile):
    rows = percentile(hot_pay_rows)
    assert len(rows.collect()) == 60_000 and is_split(rows)


def test_a_missing_parent_that_many_rows_name_is_split(spark, small_thresholds, hot_pay_rows):
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    tables["employees"] = spark.createDataFrame([(i, *[None] * 8) for i in range(200) if i not in (7, 8)], SCHEMAS["employees"])
    orphans = check_foreign_keys(tables | {"salary_sheet": hot_pay_rows})
    assert {(r.missing_value, r["count"]) for r in orphans.groupBy("missing_value").count().collect()} == {(7, 36_300), (8, 300)}
    assert len(orphans.collect()) == 36_600 and is_split(orphans)


def test_buckets_for_numbering_grow_with_the_files_read(spark, tmp_path, monkeypatch):
    spark.range(100_000).write.parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert ordinals._bucket_count(stored, None) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(ordinals, "BUCKET_BYTES", 10_000)
    assert 30 < ordinals._bucket_count(stored.where("id > 5").join(stored.limit(5), "id"), None) < 150

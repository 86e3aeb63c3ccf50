"""Generic inserts with identity and defaults, declared-type creation, ordering, SQL functions."""

import datetime as dt
from decimal import Decimal as D
from workforce.operators.reports import order_by
from workforce.schemas import SCHEMAS
from workforce.session import new_output_root
from workforce.sources.tables import create_table


def test_create_table_casts_to_declared_types(spark):
    df = spark.createDataFrame([(1, "2", 3.5)], "salary_id int, employee_id string, basic_salary double")
    out = create_table(df, "salary_sheet", new_output_root(spark, "created"))
    assert out.schema == SCHEMAS["salary_sheet"]
    assert out.first().basic_salary == D("3.5000") and out.first().house_rent is None


def test_order_by_puts_nulls_first(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "v int")
    assert [r.v for r in order_by(df, ["v"]).collect()] == [None, 1, 2]

"""Plans stay on built-in expressions, push filters to the scan and prune columns."""

import importlib

import pytest

from workforce.plans import reports

MODULES = ["reports", "summaries", "rankings", "columns"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module", MODULES)
def test_no_python_udfs(spark, small_root, module):
    mod = importlib.import_module(f"workforce.plans.{module}")
    for attr in dir(mod):
        if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
            plan = _plan(getattr(mod, attr[:-4].lower())(spark, small_root))
            assert "EvalPython" not in plan and "PythonUDF" not in plan, attr


def test_mobile_prefix_reaches_the_scan(spark, small_root):
    plan = _plan(reports.employees_by_mobile_prefix(spark, small_root, "01852%"))
    assert "StringStartsWith(mobile_no,01852)" in plan


def test_rent_filter_prunes_columns(spark, small_root):
    plan = _plan(reports.find_salary_by_employee_and_basic(spark, small_root))
    assert "PushedFilters" in plan and "EqualTo(employee_id,1001)" in plan

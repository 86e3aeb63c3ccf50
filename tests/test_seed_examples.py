"""Hand-worked answers on the source system's seed rows (phones and emails made up)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from workforce.operators import columns as C
from workforce.operators import reports as R
from workforce.operators import summaries as S
from workforce.schemas import SCHEMAS


@pytest.fixture(scope="module")
def seed(spark):
    emp = [(1001, "Alvin", "Arden", dt.date(2022, 1, 1), " Ctg", " Feni ", "01800 000 001", "a@example.com", None),
           (1002, "Hasan", "Mahmud", dt.date(2020, 1, 1), " Ctg", " Dhaka ", "01600 000 002", "b@example.com", None),
           (1003, "Khalil", "Arden", dt.date(2019, 1, 5), " Ctg", " Comilla ", "01600 000 003", "c@example.com", None),
           (1004, "Simon", "Mahmud", dt.date(2018, 7, 7), " Ctg", " Maymansing ", "01900 000 004", "d@example.com", None)]
    dept = [(101, "Accounts", ""), (102, "Sales & Marketing", ""), (103, "Brand & Marketing", ""),
            (104, "Audit", ""), (105, "Purchase", "")]
    desig = [(1, "Junior Accounts", "Accounts"), (30, "Junior Sales Officer", "Sales"), (60, "Brand Officer", "Brand"),
             (90, "Junior Audit officer", "Audit"), (120, "Junior Officer", "Purchase")]
    loc = [(1, "Dhaka", ""), (2, "Gazipur", ""), (3, "Narayanganj", ""), (4, "MunshiGanj", ""), (5, "Narsingdee", "")]
    rec = [(1, 1001, 103, 60, 1, None)]
    sal = [(1, 1001, D("20000"), D("2500"), D("1500"), D("1000"), D("2000"))]
    mk = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    return {"emp": mk(emp, "employees"), "dept": mk(dept, "departments"), "desig": mk(desig, "designations"),
            "loc": mk(loc, "job_locations"), "rec": mk(rec, "recruitment_info"), "sal": mk(sal, "salary_sheet")}


def test_payroll_roster_one_row(seed):
    rows = R.payroll_roster(seed["emp"], seed["rec"], seed["dept"], seed["desig"], seed["sal"]).collect()
    assert [(r.employee_id, r.dept_name, r.designation, r.gross_salary) for r in rows] == [
        (1001, "Brand & Marketing", "Brand Officer", D("27000.0000"))]


def test_left_and_right_joins(seed):
    left = R.employees_with_salaries(seed["emp"], seed["sal"]).collect()
    assert len(left) == 4 and sum(r.salary_id is None for r in left) == 3
    assert len(R.salaries_with_employees(seed["sal"], seed["emp"]).collect()) == 4


def test_full_outer_roster_keeps_everything(seed):
    rows = R.full_payroll_outer(seed["emp"], seed["rec"], seed["dept"], seed["desig"], seed["sal"]).collect()
    assert len(rows) == 12


def test_cross_self_and_union(seed):
    assert R.department_title_grid(seed["dept"], seed["desig"]).count() == 25
    assert sorted(r[0] for r in R.employees_with_peers(seed["emp"]).collect()) == [1001, 1002, 1003, 1004]
    assert sorted(r[0] for r in R.employee_ids_union(seed["emp"], seed["sal"]).collect()) == [1001, 1002, 1003, 1004]


def test_subquery_and_cte(seed):
    assert [r.location_id for r in R.locations_in_subquery(seed["loc"], "narayanganj ").collect()] == [3]
    rows = R.salary_cte_full_join(seed["sal"]).collect()
    assert len(rows) == 1 and rows[0].cte_employee_id is None


def test_summaries(seed):
    r = S.salary_summary(seed["sal"]).first()
    assert (r.basics, r.total_house_rent, r.avg_medical) == (1, D("2500.0000"), D("1500.0000"))
    assert [tuple(x) for x in S.headcount_by_address(seed["emp"]).collect()] == [(" Ctg", 3)]
    want = {(1001, D("2500.0000")), (None, D("2500.0000"))}
    assert {tuple(x) for x in S.rent_cube(seed["sal"], seed["emp"]).collect()} == want
    assert {tuple(x) for x in S.rent_rollup(seed["sal"], seed["emp"]).collect()} == want
    sets = {tuple(x) for x in S.rent_grouping_sets(seed["sal"], seed["emp"]).collect()}
    assert sets == {(1001, None, D("2500.0000")), (None, dt.date(2022, 1, 1), D("2500.0000"))}


def test_filters(seed):
    assert sorted(r.employee_id for r in R.find_by_first_or_last_name(seed["emp"], "Hasan", "Mahmud").collect()) == [1002, 1004]
    assert R.employees_outside_places(seed["emp"], ["Dhaka"]).count() == 4
    assert R.employees_by_mobile_prefix(seed["emp"], "01852%").count() == 0


def test_column_jobs(seed):
    labels = {r.employee_id: r.label for r in C.first_name_case_labels(seed["emp"]).collect()}
    assert labels == {1001: "Bad", 1002: "RIGHT", 1003: "BAD", 1004: "Bad"}


def test_rounding_and_arithmetic(spark):
    sal = spark.createDataFrame(
        [(1, 1, None, None, None, None, D("37.65")), (2, 1, None, None, None, None, D("-2.25")),
         (3, 1, None, None, None, None, D("10.75")), (4, 1, None, None, None, None, D("-7.9")),
         (5, 1, None, None, None, None, None)], SCHEMAS["salary_sheet"])
    got = {r.salary_id: (r.ceiling_value, r.floor_value, r.round_value, r.abs_value)
           for r in C.rounded_pay_amounts(sal).collect()}
    assert got[1] == (D("38"), D("37"), D("37.7"), D("37.65"))
    assert got[2] == (D("-2"), D("-3"), D("-2.3"), D("2.25"))
    assert got[3][:2] == (D("11"), D("10"))
    assert got[5] == (None, None, None, None)
    arith = {r.salary_id: tuple(r)[1:] for r in C.pay_arithmetic(sal, 2).collect()}
    assert arith[4] == (-7, -5, -9, -14, -3, -1)
    assert arith[5] == (None,) * 6

"""Rows that jobs must keep or add: made-up tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from workforce.operators import changes as X
from workforce.operators import integrity as I
from workforce.operators import reviews as V
from workforce.plans import changes as P
from workforce.schemas import BUSINESS_TABLES, SCHEMAS
from workforce.session import new_output_root

DAY, TIME = dt.date(2020, 5, 1), dt.datetime(2024, 1, 1, 8)
MOBILE = "01711 111 111"


def person(i, first="Ada", mobile=MOBILE, mail=None):
    return (i, first, "Doe", DAY, "UNKNOWN", None, mobile, mail, None)


def pay(i, employee, basic=100):
    return (i, employee, None if basic is None else Decimal(basic), *[Decimal(1)] * 4)


def request(i, op, employee=None, first="New", mobile=MOBILE):
    return (i, TIME + dt.timedelta(hours=i), "hrm.Employees", op, employee, first, "Doe", "5/1/2020", "Town", None, mobile, None, None)


@pytest.fixture(scope="module")
def office(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("office")
    rows = {
        "departments": [(101, "Audit", None), (102, "audit ", None), (103, "Pay", None)],
        "designations": [(30, "Clerk", None)], "job_locations": [(1, "Town", None)],
        "employees": [person(1001), person(1002), person(1003), person(1004, mobile="12")],
        "recruitment_info": [(1, 1001, 102, 30, 1, None), (2, 1001, 103, 30, 1, None), (3, 1001, None, 30, 1, None), (4, 1009, 101, 30, 1, None)],
        "salary_sheet": [pay(1, 1001), pay(2, 1002), pay(3, 1004), pay(4, 1009), pay(4, 1009), pay(5, 1001, None), pay(6, 1001, 150)],
        "employee_changes": [request(1, "Delete", 1001), request(2, "Delete", 1001), request(3, "Update", 1003, "Eve"),
                             request(4, "Delete", 1002), request(5, "Insert"), request(6, "Delete", 1001), request(7, "Insert", mobile="x")]}
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_load_refuses_broken_rows_and_what_hangs_on_them(spark, office):
    _, refused = I.validate_tables(P.load_tables(spark, office, *BUSINESS_TABLES))
    assert {tuple(r) for r in refused.collect()} == {
        ("employees", 1004, "mobile"), ("recruitment_info", 3, "not_null"), ("recruitment_info", 4, "foreign_key"), ("salary_sheet", 3, "foreign_key"), ("salary_sheet", 4, "foreign_key")}


def test_every_blocked_delete_is_written(spark, office):
    out = new_output_root(spark, "deletes")
    left = P.delete_employees(spark, office, out_root=out)
    assert sorted(r.employee_id for r in left.collect()) == [1001, 1003, 1004]
    assert sorted(r.change_id for r in spark.read.parquet(f"{out}/blocked.parquet").collect()) == [1, 2, 6]
    assert sorted(r.salary_id for r in spark.read.parquet(f"{out}/salary_sheet.parquet").collect()) == [1, 3, 4, 5, 6]


def test_only_deleted_staff_lose_pay_rows(spark, office):
    run = P.run_employee_changes(spark, office)
    assert sorted((r.employee_id, r.first_name) for r in run.employees.collect()) == [(1001, "Ada"), (1003, "Eve"), (1005, "New")]
    assert sorted(r.salary_id for r in run.salary_sheet.collect()) == [1, 3, 4, 5, 6]
    assert [(r.change_id, r.reason) for r in run.rejected.collect()] == [(7, "mobile")]


def test_runs_share_one_audit_table_and_repeats_add_nothing(spark, office):
    table = f"{new_output_root(spark, 'audit')}/employee_audit.parquet"
    want = {(1, 3, 1003), (2, 4, 1002), (2, 5, 1005)}
    for _ in range(2):
        audit = P.successive_change_runs(spark, office, cuts=[3], audit_table=table).collect()
        assert {(r.run, r.change_id, r.employee_id) for r in audit} == want and len(audit) == 3


def test_history_keeps_ids_that_a_later_run_lacks(spark):
    none = spark.createDataFrame([], SCHEMAS["recruitment_info"])
    log = spark.createDataFrame([request(1, "Update", 1001, "Eve"), request(2, "Update", 1002, "Eva")], SCHEMAS["employee_changes"])
    staff = spark.createDataFrame([person(1001), person(1002)], SCHEMAS["employees"])
    history = X.history_versions(X.apply_changes(staff, none, log, 1002))
    later = X.history_versions(X.apply_changes(staff.where("employee_id = 1001"), none, log.limit(0), 1002))
    merged = {(r.employee_id, r.version, r.is_current) for r in X.merge_history(history, later).collect()}
    assert merged == {(1001, 1, False), (1001, 2, True), (1002, 1, False), (1002, 2, True)}


def test_reviews(spark, office):
    t = P.load_tables(spark, office, *BUSINESS_TABLES)
    steps = {r.salary_id: (r.previous_basic, r.increment, r.increment_percent) for r in V.salary_increments(t["salary_sheet"]).collect()}
    assert steps[1] == (None, None, None) and steps[5] == (100, None, None) and steps[6] == (100, 50, 50.0)
    moves = {r.recruitment_id: (r.posting_no, r.department_changed, r.title_changed)
             for r in V.posting_history(t["employees"], t["recruitment_info"], t["departments"], t["designations"]).collect()}
    assert moves == {1: (1, False, False), 2: (2, True, False), 3: (3, True, False)}
    kept, merged, postings = V.merge_references(t, t["recruitment_info"])
    assert [tuple(r) for r in merged.collect()] == [("departments", 102, 101)] and kept["departments"].count() == 2
    assert {r.recruitment_id: r.department_id for r in postings.collect()} == {1: 101, 2: 103, 3: None, 4: 101}
    after = spark.createDataFrame([person(1001, "Ann"), person(1003), person(1004, mobile="12"), person(1005)], SCHEMAS["employees"])
    assert {tuple(r) for r in V.net_changes(t["employees"], after).collect()} == {
        (1001, "changed", "first_name", "Ada", "Ann"), (1002, "removed", None, None, None), (1005, "added", None, None, None)}

"""Jobs on a small made-up office, against answers worked out by hand."""

import datetime as dt
import hashlib
from decimal import Decimal as D

import pytest

from workforce.operators import changes as X
from workforce.operators import columns as C
from workforce.operators import integrity as I
from workforce.operators import rankings as K
from workforce.operators import reports as R
from workforce.operators import summaries as S
from workforce.operators.counters import counter_runs, issue_numbers
from workforce.operators.intake import mend_contacts, take_over
from workforce.operators.payroll import attendance, next_pay_rows
from workforce.schemas import SCHEMAS

DAY = dt.date
HASAN = (1001, "Hasan", "Ali", DAY(2020, 3, 5), "12, Mill Road", "Dhaka", "01852 111 222", "hasan@office.example", "1234567890")
KHALIL = (1002, "khalil ", "Uddin", DAY(2019, 7, 1), None, "dhaka ", "01711 000 333", None, None)
MINA = (1003, "Mina", "Das", None, "Sylhet", "Sylhet", "01052 444 555", "mina at office", "pending")
HANA = (1004, "Hana", "Khan", DAY(2021, 3, 9), "x" * 31, None, "01852 111 222", "hana@office.example", None)
EMPLOYEES = [HASAN, HASAN, KHALIL, MINA, HANA]
DEPARTMENTS = [(101, "Accounts", ""), (102, "Audit", None)]
DESIGNATIONS = [(30, "Clerk", None), (60, "Manager", None)]
LOCATIONS = [(1, "Dhaka", None)]
POSTINGS = [(1, 1001, 101, 30, 1, "Permanent"), (2, 1001, 102, 60, 1, None), (3, 1004, 101, 30, 1, None)]
PAY = [(1, 1001, D(20000), D(9000), D(500), D(100), D("10.5")), (2, 1001, D(25000), None, D(600), D(200), D(-7)),
       (2, 1001, D(25000), None, D(600), D(200), D(-7)), (3, 1002, D(2000), D(100), D(50), D(300), D(0)), (4, 1002, None, D(11000), None, D(1), None)]


@pytest.fixture(scope="module")
def office(spark):
    given = {"employees": EMPLOYEES, "departments": DEPARTMENTS, "designations": DESIGNATIONS, "job_locations": LOCATIONS,
             "recruitment_info": POSTINGS, "salary_sheet": PAY}
    return {name: spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1) for name, rows in given.items()}


@pytest.fixture
def emp(office):
    return office["employees"]


@pytest.fixture
def sal(office):
    return office["salary_sheet"]


def requests(spark, rows):
    return spark.createDataFrame([tuple(r.get(n) for n in SCHEMAS["employee_changes"].names) for r in rows], SCHEMAS["employee_changes"])


def got(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_declared_rules(spark, office):
    assert got(I.check_required_fields(office)) == [("employees", 1003, "joining_date")]
    assert got(I.check_primary_keys(office)) == [("employees", 1001, 2, 1)]
    long = spark.createDataFrame([(103, "n" * 51, "d" * 50 + "  "), (104, "n", "é" * 52)], SCHEMAS["departments"])
    assert got(I.check_text_lengths({"departments": long})) == [("departments", 103, "dept_name", 51), ("departments", 104, "description", 52)]
    postings = spark.createDataFrame([(7, 1001, 999, 30, None, None), (8, 5, 101, 30, 1, None)], SCHEMAS["recruitment_info"])
    assert got(I.check_foreign_keys(office | {"recruitment_info": postings})) == [
        ("recruitment_info", 7, "department_id", 999), ("recruitment_info", 8, "employee_id", 5)]


def test_new_keys_reach_the_postings(office):
    parents = {name: office[name] for name in ("departments", "designations", "job_locations")}
    changed, postings = I.cascade_key_update(parents, office["recruitment_info"], [("departments", 101, 501), ("job_locations", 1, 9)])
    assert got(changed["departments"], "department_id") == [(102,), (501,)]
    assert got(postings, "recruitment_id", "department_id", "designation_id", "location_id") == [(1, 501, 30, 9), (2, 102, 60, 9), (3, 501, 30, 9)]
    with pytest.raises(ValueError):
        I.cascade_key_update(parents, office["recruitment_info"], [("departments", 101, 102)])


def test_views_and_filters(office, emp, sal):
    assert got(R.employee_info(emp).where("employee_id = 1001")) == [HASAN[:-1]]
    assert got(R.posting_keys(office["recruitment_info"])) == [(1001, 101, 30, 1), (1001, 102, 60, 1), (1004, 101, 30, 1)]
    assert got(R.employees_in_id_range(emp, 1002, 1003)) == [KHALIL, MINA]
    assert got(R.employees_in_id_list(emp, [1004, 1001, None, 7])) == [(1001,), (1004,)]
    assert got(R.rent_below_mobile_bill(sal), "salary_id") == [(3,)]
    assert got(R.basic_plus_rent_above(sal), "salary_id") == [(1,)]
    assert got(R.salary_history(sal, 2)) == [PAY[1]]
    assert got(R.search_name(emp, "kha")) == [("Hana", "Khan"), ("khalil ", "Uddin")]


def test_joined_reports(office, emp, sal):
    rec, dept = office["recruitment_info"], office["departments"]
    assert got(R.staff_directory(emp, rec, dept)) == [
        (1001, 1, "Hasan Ali, hasan@office.example", "Accounts"), (1001, 2, "Hasan Ali, hasan@office.example", "Audit"),
        (1004, 3, "Hana Khan, hana@office.example", "Accounts")]
    details = got(R.salary_details_report(emp, sal, rec, dept))
    assert len(details) == 4 and {d[0] for d in details} == {1001}
    assert got(R.earliest_joiners(emp, rec, dept, 2)) == [
        (1001, "Hasan", DAY(2020, 3, 5), 1, "Accounts"), (1001, "Hasan", DAY(2020, 3, 5), 2, "Audit")]
    assert got(S.max_basic_salary(sal)) == [(1001, D(25000)), (1002, D(2000))]
    assert got(S.recruitment_total(rec)) == [(6, 3)]


def test_values_shared_by_a_mobile_number(emp):
    assert got(K.mobile_first_value(emp), "employee_id", "first_in_group") == [(1001, "Hasan"), (1002, "khalil "), (1003, "Mina"), (1004, "Hasan")]
    assert got(K.mobile_last_value(emp), "employee_id", "last_so_far") == [(1001, "Hasan"), (1002, "khalil "), (1003, "Mina"), (1004, "Hana")]


def test_percentiles(sal):
    # 20,000 and 25,000: 0.4 of the way between them, and the first that half of the rows reach.
    assert got(K.basic_salary_percentile_cont(sal), "salary_id", "percentile_cont") == [(1, 22000.0), (2, 22000.0), (3, 2000.0), (4, 2000.0)]
    assert got(K.basic_salary_percentile_disc(sal), "salary_id", "percentile_disc") == [(1, D(20000)), (2, D(20000)), (3, D(2000)), (4, D(2000))]


def test_columns(emp, sal):
    assert got(C.salary_due_iif(sal), "salary_id", "due") == [(1, D(20000)), (2, D(20000)), (3, D(1500)), (4, D(1500))]
    assert got(C.salary_due_choose(sal), "salary_id", "due") == [(1, D(20000))]
    assert got(C.basic_salary_isnull(sal, 7), "salary_id", "basic_or_fallback") == [(1, D(20000)), (2, D(25000)), (3, D(2000)), (4, D(7))]
    assert got(C.basic_salary_coalesce(sal), "salary_id", "first_value") == [(1, D(20000)), (2, D(25000)), (3, D(2000)), (4, D(11000))]
    draw = lambda i: int(hashlib.md5(f"5:{i}".encode()).hexdigest()[:8], 16) / 2**32
    assert got(C.seeded_employee_draw(emp, 5)) == [(i, draw(i)) for i in (1001, 1002, 1003, 1004)]
    assert got(C.formatted_joining_dates(emp.where("employee_id = 1001"))) == [
        (1001, HASAN[3], "03/05/20", "20.03.05", "05/03/20", "05.03.20", "05-03-20", "05 Mar 20")]
    assert got(C.joining_month_parts(emp), "employee_id", "month_number", "month_name") == [
        (1001, 3, "March"), (1002, 7, "July"), (1003, None, None), (1004, 3, "March")]


def test_single_kind_requests(spark, emp):
    person = {"table_name": "hrm.Employees", "first_name": "New", "last_name": "Name", "joining_date_text": "1/2/2024", "mobile_no": "01711 222 333"}
    log = requests(spark, [
        person | {"change_id": 1, "op": "Insert", "employee_id": 2000}, person | {"change_id": 2, "op": "INSERT ", "employee_id": 2000},
        person | {"change_id": 3, "op": "Insert", "employee_id": 1001}, person | {"change_id": 4, "op": "Insert", "employee_id": 2001, "mobile_no": "1"},
        person | {"change_id": 5, "op": "Update", "employee_id": 1002, "first_name": "Old"}, person | {"change_id": 6, "op": "Update", "employee_id": 1002},
        person | {"change_id": 7, "op": "Update", "employee_id": 77}])
    inserted, refused = X.insert_with_ids(emp, log)
    assert got(inserted) == [(1, 2000, "New", "Name", DAY(2024, 1, 2), None, None, "01711 222 333", None, None)]
    assert got(refused) == [(2, "id_taken"), (3, "id_taken"), (4, "mobile")]
    updated = (1002, "New", "Name", KHALIL[3], None, "dhaka ", "01711 222 333", None, None)
    assert got(X.update_employees(emp, log)) == sorted([HASAN, updated, MINA, HANA])
    assert got(X.insert_defaults(log.where("change_id = 1"))) == [(1, "New", "Name", "UNKNOWN", None)]


def test_selects_see_the_record_of_their_moment(spark, emp):
    ask = lambda i, employee: {"change_id": i, "op": "Select", "employee_id": employee, "table_name": "hrm.employees"}
    write = {"table_name": "hrm.employees", "first_name": "New", "last_name": "Name", "joining_date_text": "1/2/2024", "mobile_no": "01711 222 333"}
    log = requests(spark, [ask(1, 1002), write | {"change_id": 2, "op": "Update", "employee_id": 1002}, ask(3, 1002), ask(4, 1005),
                           write | {"change_id": 5, "op": "Insert"}, ask(6, 1005), {"change_id": 7, "op": "Delete", "employee_id": 1002, "table_name": "hrm.employees"},
                           ask(8, 1002), ask(9, 7), ask(10, None)])
    result = X.apply_changes(emp.distinct(), spark.createDataFrame([], SCHEMAS["recruitment_info"]), log, 1004)
    assert got(X.answer_selects(result, log), "change_id", "employee_id", "found", "first_name") == sorted([
        (1, 1002, True, "khalil "), (3, 1002, True, "New"), (4, 1005, False, None), (6, 1005, True, "New"), (8, 1002, False, None), (9, 7, False, None)], key=str)


def test_next_pay_rows_carry_on_the_latest_amounts(emp, sal):
    assert got(next_pay_rows(emp, sal)) == [
        (5, 1001, D(25000), D(9000), D(600), D(200), D(-7), D(34793)), (6, 1002, D(2000), D(11000), D(50), D(1), D(0), D(13051))]


def test_attendance_pairs_the_stamps_of_a_day(spark, emp):
    at = lambda *clock: dt.datetime(2024, 1, 1, *clock)
    stamps = [(1001, at(8)), (1001, at(8)), (1001, at(12, 0, 30)), (1001, at(13)), (1002, at(9)), (1002, None), (5, at(9)),
              (1001, dt.datetime(2024, 1, 2, 1)), (1001, dt.datetime(2024, 1, 2, 1, 59, 59, 999999))]
    assert got(attendance(emp, spark.createDataFrame(stamps, "employee_id long, ts timestamp_ntz"))) == [
        (1001, DAY(2024, 1, 1), 3, at(8), at(13), 240, False), (1001, DAY(2024, 1, 2), 2, stamps[-2][1], stamps[-1][1], 59, True),
        (1002, DAY(2024, 1, 1), 1, at(9), at(9), 0, False)]


def test_a_counter_goes_on_where_it_stopped(spark, tmp_path):
    ids = lambda *rows: spark.createDataFrame(rows, "id long, run int")
    counter = str(tmp_path / "counter")
    assert got(issue_numbers(ids((9, 1), (7, 1), (8, 2)), counter, 5)) == sorted([(7, 1, 1), (9, 1, 2), (8, 2, 3)])
    # Three more do not fit and get nothing; two of the last run do, and who holds a number keeps it.
    more = issue_numbers(ids((1, 3), (2, 3), (3, 3), (5, None), (4, None), (8, None)), counter, 5)
    again = issue_numbers(ids((1, 3), (5, None), (6, 1)), counter, 5)
    assert got(more) == got(again) == sorted([(7, 1, 1), (9, 1, 2), (8, 2, 3), (4, None, 4), (5, None, 5)], key=str)
    assert got(counter_runs(spark, counter), "run", "last_value", "issued", "status") == [
        (1, 2, 2, "issued"), (2, 3, 1, "issued"), (3, 3, 0, "failed"), (None, 5, 2, "issued")]


def test_mended_contacts(spark):
    rows = [(1, "01852111222", "a at b at c"), (2, "+880 01852 111 222 ", "a@b at c"), (3, "1852 111 222", None), (4, "01852-111-222\n", "at home"), (5, "00 01852 111 222", "")]
    emp = spark.createDataFrame([(i, "F", "L", None, None, None, mobile, email, None) for i, mobile, email in rows], SCHEMAS["employees"])
    once = mend_contacts(emp)
    assert got(once, "employee_id", "mobile_no", "email_address") == [
        (1, "01852 111 222", "a@b at c"), (2, "01852 111 222", "a@b at c"), (3, "1852 111 222", None), (4, "01852 111 222", "at home"), (5, "00 01852 111 222", "")]
    assert got(mend_contacts(once)) == got(once)


def test_another_office_keeps_its_references(office):
    theirs = {name: rows.distinct() for name, rows in office.items()} | {"employees": office["employees"].distinct().drop("present_address")}
    added, listed = take_over(theirs, {"employees": 5000, "departments": 200, "designations": 60, "job_locations": 1, "recruitment_info": 3, "salary_sheet": 9})
    assert got(added["employees"], "employee_id", "first_name", "present_address") == [
        (5001, "Hasan", "UNKNOWN"), (5002, "khalil ", "UNKNOWN"), (5003, "Mina", "UNKNOWN"), (5004, "Hana", "UNKNOWN")]
    assert got(added["recruitment_info"]) == [(4, 5001, 201, 61, 2, "Permanent"), (5, 5001, 202, 62, 2, None), (6, 5004, 201, 61, 2, None)]
    assert got(added["salary_sheet"], "salary_id", "employee_id") == [(10, 5001), (11, 5001), (12, 5002), (13, 5002)]
    assert got(listed.where("table_name IN ('departments', 'salary_sheet') AND old_id IN (3, 101)")) == [
        ("departments", 101, 201, None, None, None, None), ("salary_sheet", 3, 12, 5002, None, None, None)]

"""Changes on bucketed staff tables: same result as on whole tables, and only the reached buckets are touched."""

import datetime as dt
import tempfile

import pytest

from tests.test_changes_replay import random_case
from workforce.operators import changes as X
from workforce.operators.staff_buckets import StaffTables, apply_to_buckets, lay_out_staff
from workforce.schemas import SCHEMAS
from workforce.sources.buckets import BucketedTable, write_buckets
from workforce.streaming import changes as C


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def requests(spark, rows):
    """Made-up requests (change_id, op, employee_id) that all write the same valid values."""
    values = {"table_name": "hrm.Employees", "first_name": "New", "last_name": "Name", "joining_date_text": "2024-01-02", "mobile_no": "01711 222 333"}
    full = [{"change_id": c, "op": op, "employee_id": e, "change_ts": dt.datetime(2024, 1, 1)} | values for c, op, e in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in SCHEMAS["employee_changes"].names) for r in full], SCHEMAS["employee_changes"])


def staff(spark, ids):
    return spark.createDataFrame([(i, "F", "L", dt.date(2020, 1, 1), None, None, "01711 000 000", None, None) for i in ids], SCHEMAS["employees"])


def pay(spark, ids):
    return spark.createDataFrame([(10 * i + k, i, *[None] * 5) for i in ids for k in range(3)], SCHEMAS["salary_sheet"])


def postings(spark, ids):
    return spark.createDataFrame([(i, i, 101, 30, 1, None) for i in ids], SCHEMAS["recruitment_info"])


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("ids", [7, 1000])
def test_equal_to_whole_tables(spark, ids):
    start, posted, log = random_case(31, n_reqs=120)
    start = spark.createDataFrame([tuple(r[c] for c in SCHEMAS["employees"].names) for r in start], SCHEMAS["employees"])
    log = spark.createDataFrame([tuple(r[c] for c in SCHEMAS["employee_changes"].names) for r in log], SCHEMAS["employee_changes"])
    rec = postings(spark, sorted(posted))
    whole = X.apply_changes(start, rec, log, 1100)
    tables = lay_out_staff(start, rec, None, 1100, new_folder() + "/start", ids)
    tables, first = apply_to_buckets(tables, log.where("change_id <= 60"), new_folder() + "/run")
    tables, second = apply_to_buckets(StaffTables.from_json(tables.to_json()), log.where("change_id > 60"), new_folder() + "/run")
    assert same(tables.employees.read(spark), whole.employees)
    assert same(first.audit.union(second.audit.select(first.audit.columns)), whole.audit)


def test_few_requests_leave_other_buckets_alone(spark):
    before = lay_out_staff(staff(spark, range(1000, 1100)), postings(spark, [1055]), pay(spark, range(1000, 1100)), 1099, new_folder() + "/start", ids=10)
    log = requests(spark, [(1, "Update", 1003), (2, "Delete", 1042), (3, "Delete", 1055), (4, "Insert", None), (5, "Update", 9_999_999)])
    after, _ = apply_to_buckets(before, log, new_folder() + "/run")
    moved = lambda name: {b for b, f in getattr(after, name).folders.items() if getattr(before, name).folders.get(b) != f}
    # Staff 1000-1009, 1040-1049 and 1050-1059 are named and 1100 is added; only 1042 loses pay rows.
    assert moved("employees") == {100, 104, 105, 110}
    assert moved("salary_sheet") == {104}
    assert after.last_id == 1100
    rows = {r.employee_id: r.first_name for r in after.employees.read(spark).collect()}
    assert (rows[1003], rows[1100], rows[1055], 1042 in rows, len(rows)) == ("New", "New", "F", False, 100)
    assert after.salary_sheet.read(spark).count() == 297 and before.salary_sheet.read(spark).count() == 300


def test_a_batch_reads_only_the_buckets_it_names(spark, monkeypatch):
    work, opened = new_folder(), []
    for i, employee in enumerate([1003, 1042, 1042, 1077]):
        requests(spark, [(i, "Update", employee)]).coalesce(1).write.mode("append").parquet(f"{work}/in")
    original = BucketedTable.read

    def counted(table, session, buckets=None):
        rows = original(table, session, buckets)
        if "first_name" in table.schema.names:
            opened.append(len(rows.inputFiles()))
        return rows

    monkeypatch.setattr(BucketedTable, "read", counted)
    C.start_change_stream(spark, f"{work}/in", staff(spark, range(1000, 1100)), postings(spark, []), 1099, f"{work}/out", f"{work}/checkpoint",
                          dt.datetime(2024, 1, 1), files_per_batch=1, bucket_ids=10).awaitTermination()
    assert opened == [1, 1, 1, 1]
    assert C.employees_table(spark, None, f"{work}/out").where("first_name = 'New'").count() == 3


def test_rows_outside_the_replaced_buckets_are_refused(spark):
    table = write_buckets(staff(spark, [5, 15]), "employee_id", new_folder() + "/t", ids=10)
    with pytest.raises(ValueError, match="not replaced"):
        table.replace(staff(spark, [6, 16]), [0], new_folder() + "/t")
    assert table.replace(staff(spark, []), [0], new_folder() + "/t").read(spark).select("employee_id").collect() == [(15,)]
    assert table.read(spark, [7]).count() == 0


def test_updates_are_written_twice_at_most(spark, monkeypatch):
    """Once as judged requests and once with the staff row they change."""
    written, original = [], X.materialize_df

    def counted(rows, label):
        kept = original(rows, label)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(X, "materialize_df", counted)
    before = lay_out_staff(staff(spark, range(1000, 1010)), postings(spark, []), None, 1009, new_folder() + "/start")
    log = requests(spark, [(i, "Update", 1000 + i % 10) for i in range(500)])
    _, result = apply_to_buckets(before, log, new_folder() + "/run")
    assert result.audit.count() == 500
    assert sum(written) == 2 * 500 + 10


def test_staff_and_requests_are_not_gathered_for_a_broadcast(spark):
    log = requests(spark, [(1, "Update", 1003), (2, "Delete", 1004), (3, "Update", 1005)])
    result = X.apply_changes(staff(spark, range(1000, 1100)), postings(spark, [1005]), log, 1099)
    for rows in (result.employees, result.audit.where("audit_action <> 'INSERT'")):
        joins = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
        assert joins and all("_ord_bucket" in line for line in joins if "Broadcast" in line)

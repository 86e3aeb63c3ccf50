"""Change requests applied to staff tables that are kept in buckets of neighbouring employee ids.

A run reads and rewrites only the buckets whose staff the requests name or add, and only the pay rows in
buckets of deleted staff. Its cost follows the requests, not the size of the tables; requests that name
ids from everywhere still reach every bucket.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from workforce.operators import changes as X
from workforce.schemas import SCHEMAS
from workforce.sources.buckets import BUCKET_IDS, BucketedTable, write_buckets


@dataclass(frozen=True)
class StaffTables:
    employees: BucketedTable
    postings: BucketedTable                  # the distinct employee_ids that postings name
    salary_sheet: BucketedTable | None
    last_id: int                             # the last id given to an inserted employee

    def to_json(self) -> str:
        """Where the tables lie, for a later run to go on from."""
        tables = {name: {"ids": t.ids, "folders": t.folders} for name, t in vars(self).items() if isinstance(t, BucketedTable)}
        return json.dumps({"last_id": self.last_id} | tables)

    @classmethod
    def from_json(cls, text: str) -> StaffTables:
        stored = json.loads(text)

        def table(name: str) -> BucketedTable | None:
            if name not in stored:
                return None
            schema = SCHEMAS[name] if name != "postings" else StructType([SCHEMAS["employees"]["employee_id"]])
            return BucketedTable(schema, "employee_id", stored[name]["ids"], {int(b): f for b, f in stored[name]["folders"].items()})

        return cls(table("employees"), table("postings"), table("salary_sheet"), stored["last_id"])


def lay_out_staff(employees: DataFrame, postings: DataFrame, salary_sheet: DataFrame | None, last_id: int,
                  path: str, ids: int = BUCKET_IDS) -> StaffTables:
    """Write the tables that change requests are applied to in buckets under the new folder ``path``."""
    put = lambda name, rows: write_buckets(rows, "employee_id", f"{path}/{name}", ids)
    return StaffTables(put("employees", employees), put("postings", postings.select("employee_id").distinct()),
                       None if salary_sheet is None else put("salary_sheet", salary_sheet), last_id)


def apply_to_buckets(tables: StaffTables, changes: DataFrame, path: str, view: bool = False) -> tuple[StaffTables, X.ChangeResult]:
    """Apply the requests in ``change_id`` order; give the tables to go on from and what was done.

    New files go to the new folder ``path``. The result's ``employees`` are the rows of the buckets that
    were rewritten.
    """
    spark, staff = changes.sparkSession, tables.employees
    reqs = X.judged_requests(changes, view)
    inserts = reqs.where("_op = 'insert' AND size(_faults) = 0").count()
    touched = set(staff.buckets_named(reqs.where("_op <> 'insert' AND employee_id IS NOT NULL").select("employee_id")))
    if inserts:
        touched |= set(range((tables.last_id + 1) // staff.ids, (tables.last_id + inserts) // staff.ids + 1))
    result = X.apply_judged(staff.read(spark, touched), tables.postings.read(spark, touched), reqs, tables.last_id, view)
    employees = staff.replace(result.employees, touched, f"{path}/employees")
    salary_sheet = tables.salary_sheet
    if salary_sheet is not None:
        gone = result.deaths.select("employee_id")
        if reached := salary_sheet.buckets_named(gone):
            left = salary_sheet.read(spark, reached).join(gone, "employee_id", "left_anti")
            salary_sheet = salary_sheet.replace(left, reached, f"{path}/salary_sheet")
    return StaffTables(employees, tables.postings, salary_sheet, tables.last_id + inserts), result

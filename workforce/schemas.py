"""Declared schemas and column rules of the HR tables.

Ids are 64-bit integers, money is decimal(19,4), text is unbounded in storage and its declared
width is checked by a rule instead. The rule tables here are plain data used by the validation jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
ID = T.LongType()
TEXT = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EMPLOYEE_COLUMNS = ["employee_id", "first_name", "last_name", "joining_date", "present_address",
                    "permanent_address", "mobile_no", "email_address", "emp_nid"]
SALARY_COLUMNS = ["salary_id", "employee_id", "basic_salary", "house_rent", "medical",
                  "mobile_bill", "travel_allowance"]
PAY_COMPONENTS = ["basic_salary", "house_rent", "medical", "mobile_bill", "travel_allowance"]

SCHEMAS: dict[str, T.StructType] = {
    "employees": _struct(
        ("employee_id", ID), ("first_name", TEXT), ("last_name", TEXT), ("joining_date", T.DateType()),
        ("present_address", TEXT), ("permanent_address", TEXT), ("mobile_no", TEXT),
        ("email_address", TEXT), ("emp_nid", TEXT)),
    "departments": _struct(("department_id", ID), ("dept_name", TEXT), ("description", TEXT)),
    "designations": _struct(("designation_id", ID), ("designation", TEXT), ("remarks", TEXT)),
    "job_locations": _struct(("location_id", ID), ("posting_location", TEXT), ("description", TEXT)),
    "recruitment_info": _struct(
        ("recruitment_id", ID), ("employee_id", ID), ("department_id", ID), ("designation_id", ID),
        ("location_id", ID), ("description", TEXT)),
    "salary_sheet": _struct(
        ("salary_id", ID), ("employee_id", ID), ("basic_salary", MONEY), ("house_rent", MONEY),
        ("medical", MONEY), ("mobile_bill", MONEY), ("travel_allowance", MONEY)),
    "employee_changes": _struct(
        ("change_id", ID), ("change_ts", T.TimestampNTZType()), ("table_name", TEXT), ("op", TEXT),
        ("employee_id", ID), ("first_name", TEXT), ("last_name", TEXT), ("joining_date_text", TEXT),
        ("present_address", TEXT), ("permanent_address", TEXT), ("mobile_no", TEXT),
        ("email_address", TEXT), ("emp_nid", TEXT)),
}

AUDIT_SCHEMA = _struct(
    ("change_id", ID), *[(f.name, f.dataType) for f in SCHEMAS["employees"].fields],
    ("audit_action", TEXT), ("audit_timestamp", T.TimestampNTZType()))

BUSINESS_TABLES = ["departments", "designations", "job_locations", "employees", "recruitment_info",
                   "salary_sheet"]

# The key of each table is its first column.
KEY = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Columns declared NOT NULL (beyond the key, which the key check covers).
REQUIRED = {
    "employees": ["first_name", "last_name", "joining_date", "mobile_no"],
    "departments": ["dept_name"],
    "designations": ["designation"],
    "job_locations": ["posting_location"],
    "recruitment_info": ["employee_id", "department_id", "designation_id", "location_id"],
    "salary_sheet": ["employee_id"],
}

# Columns the validated load requires: the declared NOT NULL columns except the pay row's
# employee id, whose absence the load reports as a missing parent instead.
LOAD_REQUIRED = {t: [c for c in cols if (t, c) != ("salary_sheet", "employee_id")]
                 for t, cols in REQUIRED.items()}

# Declared text widths checked by the load (characters after trailing blanks are removed).
LOAD_LENGTHS = {
    "employees": {"first_name": 20, "last_name": 20, "present_address": 60,
                  "permanent_address": 60, "email_address": 50, "emp_nid": 30},
    "departments": {"dept_name": 50, "description": 50},
    "designations": {"designation": 50, "remarks": 50},
    "job_locations": {"posting_location": 50, "description": 30},
    "recruitment_info": {"description": 30},
    "salary_sheet": {},
}

# The width report also covers the mobile number column, declared char(15).
DECLARED_LENGTHS = {t: dict(cols) for t, cols in LOAD_LENGTHS.items() if t != "salary_sheet"}
DECLARED_LENGTHS["employees"] = {"first_name": 20, "last_name": 20, "present_address": 60,
                                 "permanent_address": 60, "mobile_no": 15, "email_address": 50,
                                 "emp_nid": 30}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("recruitment_info", "employee_id", "employees", "employee_id"),
    ("recruitment_info", "department_id", "departments", "department_id"),
    ("recruitment_info", "designation_id", "designations", "designation_id"),
    ("recruitment_info", "location_id", "job_locations", "location_id"),
    ("salary_sheet", "employee_id", "employees", "employee_id"),
]

# Tables whose key another table references; truncating them is refused.
REFERENCED_TABLES = sorted({parent for _, _, parent, _ in FOREIGN_KEYS})

# Where identity numbering starts for each table with an identity key.
IDENTITY_SEED = {"employees": 1001, "departments": 101, "job_locations": 1, "recruitment_info": 1,
                 "salary_sheet": 1}

# Audit labels written for each applied change, as the source system's triggers name them.
AUDIT_INSERT = "Inserted Record -- After Insert Trigger."
AUDIT_UPDATE = "Updated Record -- After Update Trigger."
AUDIT_DELETE = "Deleted -- After Delete Trigger."

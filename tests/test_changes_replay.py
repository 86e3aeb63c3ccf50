"""The set-based change application equals replaying the log one request at a time.

Logs are random and made up for the test: names, phones and emails are invented, and some
requests break rules on purpose (bad phones, missing names, impossible dates, long text).
"""

import datetime as dt
import random
import re

import pytest

from workforce.operators import changes as X
from workforce.schemas import EMPLOYEE_COLUMNS, SCHEMAS

FIELDS = EMPLOYEE_COLUMNS[1:]


def _date(text):
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        mo, d, y = map(int, m.groups())
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
        if not m:
            return None
        y, mo, d = map(int, m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def _long(v, n):
    return v is not None and len(v.rstrip(" ")) > n


def _bad_mobile(v):
    return v is not None and not re.fullmatch(r"01[0-9]{3} [0-9]{3} [0-9]{3}", v.rstrip(" "))


def _insert_ok(r, view):
    if any(r[c] is None for c in ["first_name", "last_name", "joining_date_text", "mobile_no"]):
        return False
    if _date(r["joining_date_text"]) is None:
        return False
    widths = {"first_name": 20, "last_name": 20, "present_address": 60, "permanent_address": 60,
              "email_address": 50}
    if not view:
        widths["emp_nid"] = 30
    if any(_long(r[c], n) for c, n in widths.items()):
        return False
    if _bad_mobile(r["mobile_no"]):
        return False
    return r["email_address"] is None or "@" in r["email_address"]


def _update_ok(r, view):
    if view:
        return r["mobile_no"] is not None and not _bad_mobile(r["mobile_no"])
    if any(r[c] is None for c in ["first_name", "last_name", "mobile_no"]):
        return False
    if _long(r["first_name"], 20) or _long(r["last_name"], 20) or _long(r["emp_nid"], 30):
        return False
    return not _bad_mobile(r["mobile_no"])


def replay(start, posted, log, last_id, view=False):
    rows = {r["employee_id"]: dict(r) for r in start}
    audit = []
    seen = set()
    for req in sorted(log, key=lambda r: r["change_id"]):
        if req["change_id"] in seen:
            continue
        seen.add(req["change_id"])
        target = (req["table_name"] or "").rstrip(" ").lower() if req["table_name"] is not None else None
        op = req["op"].rstrip(" ").lower() if req["op"] is not None else None
        if target != "hrm.employees" or op not in ("insert", "update", "delete"):
            continue
        eid = req["employee_id"]
        if op == "insert" and _insert_ok(req, view):
            last_id += 1
            row = {c: req.get(c) for c in FIELDS}
            row["joining_date"] = _date(req["joining_date_text"])
            if view:
                row["emp_nid"] = None
            row["employee_id"] = last_id
            rows[last_id] = row
            audit.append((req["change_id"], last_id, X.AUDIT_INSERT))
        elif op == "update" and eid in rows and _update_ok(req, view):
            for c in (["mobile_no"] if view else X.UPDATE_FIELDS):
                rows[eid][c] = req[c]
            audit.append((req["change_id"], eid, X.AUDIT_UPDATE))
        elif op == "delete" and eid in rows and eid not in posted:
            audit.append((req["change_id"], eid, X.AUDIT_DELETE))
            del rows[eid]
    return rows, audit


def random_case(seed, n_start=12, n_reqs=160):
    rnd = random.Random(seed)
    phone = lambda: rnd.choice(["01712 345 {:03d}", "01712345{:03d}", "01912 000 {:03d} ", "+880 1712 345 {:03d}"]).format(rnd.randrange(1000))
    start = []
    for i in range(n_start):
        start.append({"employee_id": 1001 + i, "first_name": f"Name{i}", "last_name": "Family",
                      "joining_date": dt.date(2020, 1, 1 + i), "present_address": "Town",
                      "permanent_address": None, "mobile_no": f"01712 345 {i:03d}",
                      "email_address": f"p{i}@example.com", "emp_nid": str(1000000000 + i)})
    posted = {1001 + i for i in range(0, n_start, 4)}
    log = []
    for cid in range(1, n_reqs + 1):
        op = rnd.choice(["Insert", "Update", "update ", "Delete", "DELETE", "Select", "Upsert", None])
        target = rnd.choice(["hrm.Employees"] * 6 + ["HRM.EMPLOYEES ", "Employees", None])
        eid = rnd.choice(list(range(1001, 1001 + n_start + 25)) + [None, 0])
        req = {"change_id": cid, "change_ts": dt.datetime(2024, 1, 1) + dt.timedelta(minutes=cid),
               "table_name": target, "op": op, "employee_id": eid,
               "first_name": rnd.choice([f"F{cid}", None, "X" * 25]),
               "last_name": rnd.choice([f"L{cid}", f"L{cid}", None]),
               "joining_date_text": rnd.choice(["1/5/2019", "2019-01-05", " 2019-01-05 ", "02/30/2022", None, ""]),
               "present_address": rnd.choice(["Town", None]), "permanent_address": None,
               "mobile_no": rnd.choice([phone(), f"01812 000 {cid % 1000:03d}"]),
               "email_address": rnd.choice(["a@b.c", "no-at", None]),
               "emp_nid": rnd.choice([str(cid), None, "9" * 31])}
        log.append(req)
        if rnd.random() < 0.05:
            log.append(dict(req))
    return start, posted, log


@pytest.mark.parametrize("seed,view", [(1, False), (2, False), (3, True), (4, False)])
def test_set_based_equals_replay(spark, seed, view):
    start, posted, log = random_case(seed)
    emp_schema = SCHEMAS["employees"]
    start_df = spark.createDataFrame([tuple(r[c] for c in emp_schema.names) for r in start], emp_schema)
    log_df = spark.createDataFrame([tuple(r[c] for c in SCHEMAS["employee_changes"].names) for r in log],
                                   SCHEMAS["employee_changes"])
    rec_df = spark.createDataFrame([(i, e, 101, 30, 1, None) for i, e in enumerate(sorted(posted))],
                                   SCHEMAS["recruitment_info"])
    result = X.apply_changes(start_df, rec_df, log_df, 1100, view)
    want_rows, want_audit = replay(start, posted, log, 1100, view)
    got = {r["employee_id"]: r.asDict() for r in result.employees.collect()}
    assert got == want_rows
    got_audit = sorted((r["change_id"], r["employee_id"], r["audit_action"])
                       for r in result.audit.collect())
    assert got_audit == sorted(want_audit)


def test_spread_numbering_gives_the_same_ids(spark):
    start, posted, log = random_case(5)
    log_df = spark.createDataFrame([tuple(r[c] for c in SCHEMAS["employee_changes"].names) for r in log],
                                   SCHEMAS["employee_changes"])
    plain = {r[0]: r[1] for r in X.assign_insert_ids(log_df, 1100).collect()}
    spark.conf.set("spark.workforce.window.maxGroupRows", "0")
    try:
        spread = {r[0]: r[1] for r in X.assign_insert_ids(log_df.repartition(7), 1100).collect()}
    finally:
        spark.conf.unset("spark.workforce.window.maxGroupRows")
    assert plain == spread
    assert sorted(plain.values()) == list(range(1101, 1101 + len(plain)))

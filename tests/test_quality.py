"""Duplicate groups against a brute-force closure; approximate jobs within their error bounds."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from workforce.operators import quality as Q
from workforce.operators import summaries as S
from workforce.plans import summaries as PS
from workforce.schemas import SCHEMAS
from workforce.sources import read_table


def test_duplicate_groups_follow_chains(spark):
    # Made-up staff: 1-2 share a phone, 2-3 share an email, 3-4 a national id, 5 alone, 6-7 share
    # a phone written with +880, 8 has too few digits to link.
    rows = [(1, "01711 111 111", "a@x.org", None), (2, "01711111111 ", "B@x.org ", None),
            (3, "01999 999 999", " b@x.org", "1234567890"), (4, "01888 888 888", None, "12-3456-7890"),
            (5, "01555 555 555", "solo@x.org", None), (6, "+880 01666 666 666", None, None),
            (7, "01666 666 666", None, "pending"), (8, "123", "no-at", "123")]
    full = [(i, "F", "L", None, None, None, m, e, n) for i, m, e, n in rows]
    emp = spark.createDataFrame(full, SCHEMAS["employees"])
    got = {r.employee_id: (r.group_id, r.group_size) for r in Q.duplicate_person_groups(emp).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 6: (6, 2), 7: (6, 2)}


def test_duplicate_groups_match_brute_force(spark, odd_root):
    emp = read_table(spark, odd_root, "employees")
    keys = [(r.employee_id, r.key) for r in Q.identity_keys(emp).collect()]
    by_key = defaultdict(set)
    for i, k in keys:
        by_key[k].add(i)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            parent[max(a, b)] = min(a, b)
    comps = defaultdict(set)
    for i in {i for i, _ in keys}:
        comps[find(i)].add(i)
    want = {i: (min(c), len(c)) for c in comps.values() if len(c) > 1 for i in c}
    got = {r.employee_id: (r.group_id, r.group_size) for r in Q.duplicate_person_groups(emp).collect()}
    assert got == want


def _exact_quantile(values, q):
    values = sorted(values)
    if q <= 0:
        return values[0]
    return values[min(len(values), math.ceil(q * len(values))) - 1]


def test_approx_percentiles_within_bounds(spark, odd_root):
    approx = {r.department_id: r for r in PS.approx_gross_percentiles_by_department(spark, odd_root).collect()}
    tables = {n: read_table(spark, odd_root, n) for n in
              ["employees", "recruitment_info", "departments", "salary_sheet"]}
    staff = S.department_staff(tables["employees"], tables["recruitment_info"], tables["departments"])
    rows = (staff.join(S.pay_rows_with_gross(tables["salary_sheet"]).where(F.col("gross").isNotNull()),
                       "employee_id").select("department_id", "gross").collect())
    per = defaultdict(list)
    for r in rows:
        per[r.department_id].append(r.gross)
    assert set(approx) == set(per)
    for dep, vals in per.items():
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            got = getattr(approx[dep], name)
            lo, hi = _exact_quantile(vals, p - 0.01), _exact_quantile(vals, min(1, p + 0.01))
            assert lo <= got <= hi and got in vals


def test_approx_distinct_staff_within_bounds(spark, odd_root):
    changes = read_table(spark, odd_root, "employee_changes")
    got = {r.day: r.staff for r in S.approx_changed_employees_daily(changes).collect()}
    exact = (changes.where(F.lower(F.rtrim("op")).isin("update", "delete") & F.col("employee_id").isNotNull())
             .groupBy(F.to_date("change_ts").alias("day")).agg(F.countDistinct("employee_id").alias("n")))
    for r in exact.collect():
        assert abs(got[r.day] - r.n) <= max(0.05 * r.n, 2)

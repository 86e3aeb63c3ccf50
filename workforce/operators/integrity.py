"""Declared table rules as whole-table jobs.

The source system enforced keys, NOT NULL, widths, the mobile form, the '@' in emails and foreign
keys row by row. Here each rule is a projection or an anti join over the whole table, and every
check returns the offending rows instead of failing the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.text import email_ok, mobile_ok, text_length
from workforce.schemas import (DECLARED_LENGTHS, FOREIGN_KEYS, KEY, LOAD_LENGTHS, LOAD_REQUIRED,
                               REQUIRED, SCHEMAS)
from workforce.sources import distinct_rows
from workforce.sources.tables import materialize as materialize_df


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _violations(df: DataFrame, table: str, checks: list[tuple[str, Column]],
                with_column: bool = True) -> DataFrame:
    """(table_name, row_key, column_name) for each (column, broken-condition) pair, in one pass.

    The conditions are gathered into one array per row and exploded, so the table is scanned once
    however many rules it has.
    """
    key = KEY[table]
    tagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (df.select(F.col(key).alias("row_key"), F.explode(tagged).alias("column_name"))
            .where(F.col("column_name").isNotNull())
            .select(F.lit(table).alias("table_name"), "row_key", "column_name"))


def check_mobile_numbers(emp: DataFrame, strict: bool = False) -> DataFrame:
    return (emp.select("employee_id", "mobile_no").distinct()
            .where(~F.coalesce(mobile_ok("mobile_no", strict), F.lit(True))))


def check_email_addresses(emp: DataFrame) -> DataFrame:
    return (emp.select("employee_id", "email_address").distinct()
            .where(~F.coalesce(email_ok("email_address"), F.lit(True))))


def check_required_fields(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [_violations(tables[t], t, [(c, F.col(c).isNull()) for c in cols])
              for t, cols in REQUIRED.items() if t in tables]
    return _union(frames).distinct()


def check_text_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for t, limits in DECLARED_LENGTHS.items():
        if t not in tables or not limits:
            continue
        key = KEY[t]
        pairs = F.array(*[F.when(text_length(c) > n, F.struct(F.lit(c).alias("c"),
                                                              text_length(c).alias("n")))
                          for c, n in limits.items()])
        frames.append(tables[t].select(F.col(key).alias("row_key"), F.explode(pairs).alias("v"))
                      .where(F.col("v").isNotNull())
                      .select(F.lit(t).alias("table_name"), "row_key",
                              F.col("v.c").alias("column_name"), F.col("v.n").cast("int").alias("length")))
    return _union(frames).distinct()


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys that are NULL or held by two or more rows, with row and distinct-row counts.

    One aggregate on the whole row gives each distinct row's copies; a second, on the key over
    those much smaller partial results, gives both counts.
    """
    frames = []
    for t in ("employees", "departments", "designations", "job_locations"):
        if t not in tables:
            continue
        key = KEY[t]
        df = tables[t]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = per_row.groupBy(key).agg(F.sum("_copies").alias("row_count"),
                                           F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(per_key.where(F.col(key).isNull() | (F.col("row_count") >= 2))
                      .select(F.lit(t).alias("table_name"), F.col(key).alias("row_key"),
                              "row_count", "distinct_rows"))
    return _union(frames)


def check_foreign_keys(tables: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Orphan references: child values (not NULL) that no parent row has.

    ``parents`` overrides the parent tables (the load passes its accepted rows). Missing ids are found
    among the distinct references first; child rows are looked up only by those.
    """
    parents = parents or tables
    named = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        ids = tables[child].select(F.col(col).alias("missing_value")).where("missing_value IS NOT NULL").distinct()
        stored = parents[parent].select(F.col(pcol).alias("missing_value"))
        named.append(ids.join(stored, "missing_value", "left_anti")
                     .select(F.lit(child).alias("child_table"), F.lit(col).alias("column_name"), "missing_value"))
    # Written out, so that the joins know its size and can split an id that very many rows name.
    missing = materialize_df(_union(named), "missing-ids")
    frames = []
    for child, col, _, _ in FOREIGN_KEYS:
        own = missing.where((F.col("child_table") == child) & (F.col("column_name") == col))
        rows = tables[child].select(F.col(KEY[child]).alias("row_key"), F.col(col).alias("missing_value"))
        frames.append(rows.join(own, "missing_value").select("child_table", "row_key", "column_name", "missing_value"))
    # Dealt anew by row, since adaptive execution only splits joins whose order of rows nothing relies on.
    return _union(frames).repartition("row_key", "missing_value").distinct()


def employee_rule_checks(df: DataFrame, columns: list[str] | None = None,
                         date_col: str = "joining_date") -> list[tuple[str, Column]]:
    """(rule, broken) pairs of the employees rules over the given written columns.

    NULL passes every rule except not_null.
    """
    cols = columns or SCHEMAS["employees"].names
    checks = []
    required = [c for c in REQUIRED["employees"] if c in cols]
    if required:
        checks.append(("not_null", reduce(lambda a, b: a | b,
                                          [(F.col(date_col) if c == "joining_date" else F.col(c)).isNull()
                                           for c in required])))
    widths = [(c, n) for c, n in LOAD_LENGTHS["employees"].items() if c in cols]
    if widths:
        checks.append(("length", reduce(lambda a, b: a | b,
                                        [F.coalesce(text_length(c) > n, F.lit(False)) for c, n in widths])))
    if "mobile_no" in cols:
        checks.append(("mobile", ~F.coalesce(mobile_ok("mobile_no"), F.lit(True))))
    if "email_address" in cols:
        checks.append(("email", ~F.coalesce(email_ok("email_address"), F.lit(True))))
    return checks


def row_rules(table: str, df: DataFrame) -> list[tuple[str, Column]]:
    """Rules a single row can break, without looking at other rows or tables."""
    if table == "employees":
        return employee_rule_checks(df)
    checks = []
    if LOAD_REQUIRED.get(table):
        checks.append(("not_null", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in LOAD_REQUIRED[table]])))
    widths = LOAD_LENGTHS.get(table, {})
    if widths:
        checks.append(("length", reduce(lambda a, b: a | b,
                                        [F.coalesce(text_length(c) > n, F.lit(False)) for c, n in widths.items()])))
    return checks


def validate_tables(tables: dict[str, DataFrame], only: list[str] | None = None,
                    materialize: bool = True) -> tuple[dict[str, DataFrame], DataFrame]:
    """Check the raw tables; return accepted tables and the quarantine.

    Quarantine rows are (table_name, row_key, rule), one per distinct broken rule and id. Accepted
    tables keep one copy of each exactly repeated row whose id broke nothing. Parents are settled
    first, since a posting or pay row is an orphan when its parent row was rejected. ``only``
    limits the work to some tables (and the parents they need).

    Per table the work is one whole-row distinct and one aggregate per id: the aggregate counts
    the id's distinct rows, keeps one flag per rule (a fixed-size max, so it combines map-side even
    for an id with very many rows) and the id's row, from which both the quarantine and the accepted
    row follow. With ``materialize`` that per-id result is written once and read back.
    """
    keep = (lambda df: materialize_df(df, "validate")) if materialize else (lambda df: df)
    accepted: dict[str, DataFrame] = {}
    issues: list[DataFrame] = []
    parents = ["departments", "designations", "job_locations", "employees"]
    children = ["recruitment_info", "salary_sheet"]
    wanted = set(only or parents + children)
    if "recruitment_info" in wanted:
        wanted |= set(parents)
    if "salary_sheet" in wanted:
        wanted.add("employees")
    parent_ids: dict[str, DataFrame] = {}
    for t in [x for x in parents + children if x in wanted]:
        key = KEY[t]
        cols = tables[t].columns
        rows = distinct_rows(tables[t])
        checks = row_rules(t, rows)
        for _, col, parent, pcol in [fk for fk in FOREIGN_KEYS if fk[0] == t]:
            # Written out, so that the join can split a parent that very many rows name.
            if parent not in parent_ids:
                parent_ids[parent] = keep(accepted[parent].select(pcol).distinct())
            ids = parent_ids[parent].select(F.col(pcol).alias(f"_fk_{col}"))
            rows = rows.join(ids, rows[col] == ids[f"_fk_{col}"], "left")
            checks.append(("foreign_key", F.col(col).isNotNull() & F.col(f"_fk_{col}").isNull()))
        flags = [F.max(F.coalesce(cond, F.lit(False)).cast("int")).alias(f"_rule{i}")
                 for i, (_, cond) in enumerate(checks)]
        per_key = keep(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"),
                                             F.first(F.struct(*cols)).alias("_row"), *flags))
        names = [F.when(F.col("_rows") > 1, F.lit("duplicate_key"))]
        names += [F.when(F.col(f"_rule{i}") == 1, F.lit(rule)) for i, (rule, _) in enumerate(checks)]
        text = F.concat_ws(",", *names)
        broken = F.array_distinct(F.when(text == "", F.array().cast("array<string>"))
                                  .otherwise(F.split(text, ",")))
        with_rules = per_key.withColumn("_broken", broken)
        issues.append(with_rules.select(F.lit(t).alias("table_name"), F.col(key).alias("row_key"),
                                        F.explode("_broken").alias("rule")))
        accepted[t] = (with_rules.where(F.size("_broken") == 0)
                       .select(*[F.col("_row." + c).alias(c) for c in cols]))
    return accepted, _union(issues)


def data_quality_summary(quarantine: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rejected ids per table and rule, with their share of the table's distinct ids."""
    # One row per table: a bounded side to broadcast.
    sizes = _union([tables[t].agg(F.countDistinct(KEY[t]).alias("_ids"))
                    .select(F.lit(t).alias("table_name"), "_ids") for t in tables])
    per_rule = quarantine.groupBy("table_name", "rule").agg(
        F.countDistinct("row_key").alias("bad_rows"))
    return (per_rule.join(F.broadcast(sizes), "table_name")
            .select("table_name", "rule", "bad_rows",
                    (F.col("bad_rows") / F.col("_ids")).cast("double").alias("share")))


def cascade_delete(emp: DataFrame, sal: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Employees and pay rows without the given ids (a DataFrame with column employee_id)."""
    gone = materialize_df(ids.select("employee_id").distinct(), "deleted-ids")
    return (emp.join(gone, "employee_id", "left_anti").select(*emp.columns),
            sal.join(gone, "employee_id", "left_anti").select(*sal.columns))


def restrict_deletes(ids: DataFrame, emp: DataFrame, rec: DataFrame) -> DataFrame:
    """Outcome per requested id: absent (no employee), blocked (a posting names it) or allowed."""
    req = ids.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    have = emp.select("employee_id").distinct().withColumn("_have", F.lit(True))
    posted = rec.select("employee_id").distinct().withColumn("_posted", F.lit(True))
    out = req.join(have, "employee_id", "left").join(posted, "employee_id", "left")
    outcome = (F.when(F.col("_have").isNull(), "absent").when(F.col("_posted").isNotNull(), "blocked")
               .otherwise("allowed"))
    return out.select("employee_id", outcome.alias("outcome"))


PARENT_OF = {"departments": "department_id", "designations": "designation_id",
             "job_locations": "location_id"}


def cascade_key_update(parents: dict[str, DataFrame], rec: DataFrame,
                       key_map: list[tuple[str, int, int]]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Re-key parent rows and carry the new keys into postings.

    Fails before producing anything if an old id is mapped twice, or a new id collides with an id
    the parent keeps.
    """
    spark = rec.sparkSession
    for table, _, _ in key_map:
        if table not in PARENT_OF:
            raise ValueError(f"{table} is not a parent of postings")
    olds = [(t, o) for t, o, _ in key_map]
    if len(set(olds)) != len(olds):
        raise ValueError("an old id appears twice in the key map")
    new_parents = dict(parents)
    out = rec
    for table, key in PARENT_OF.items():
        pairs = [(int(o), int(n)) for t, o, n in key_map if t == table]
        if not pairs:
            continue
        m = spark.createDataFrame(pairs, "_old long, _new long")
        kept = parents[table].join(F.broadcast(m), F.col(key) == F.col("_old"), "left_anti")
        clash = kept.join(F.broadcast(m), F.col(key) == F.col("_new"), "left_semi").limit(1).count()
        if clash:
            raise ValueError(f"a new {key} collides with an id {table} keeps")
        new_parents[table] = (parents[table].join(F.broadcast(m), F.col(key) == F.col("_old"), "left")
                              .withColumn(key, F.coalesce(F.col("_new"), F.col(key)))
                              .select(*parents[table].columns))
        out = (out.join(F.broadcast(m.withColumnRenamed("_old", "_o").withColumnRenamed("_new", "_n")),
                        F.col(key) == F.col("_o"), "left")
               .withColumn(key, F.when(F.col("_o").isNotNull(), F.col("_n")).otherwise(F.col(key)))
               .select(*rec.columns))
    return new_parents, out

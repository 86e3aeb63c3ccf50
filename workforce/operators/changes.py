"""Change requests against the staff table: validation, application, audit and history.

The change log is applied in ``change_id`` order without a row loop. Ids are never reused and an
update overwrites a fixed set of columns, so the sequential result reduces to set operations:

1. Inserts that pass the staff rules get ids last_id+1, +2, ... in change_id order.
2. Every id has a lifetime: from the start (staff already loaded) or its insert, until its first
   delete after that point, unless a posting names it (then deletes are blocked).
3. Updates inside the lifetime apply; the last one decides the final values.
4. Audit rows are the applied inserts, updates and deletes with the row image at that moment.

Each step is a join on employee_id or a grouped aggregate (first delete, last update), which
aggregate map-side, so an id holding a large share of the log does not end up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.dates import ntz_literal, parse_request_date
from workforce.functions.text import email_ok, mobile_ok, text_key, text_length
from workforce.operators.ordinals import consecutive_ids, number_rows, prefix_max
from workforce.schemas import (AUDIT_DELETE, AUDIT_INSERT, AUDIT_UPDATE, EMPLOYEE_COLUMNS,
                               LOAD_LENGTHS)
from workforce.sources import distinct_rows, unique_by_key
from workforce.sources.tables import materialize as materialize_df

TARGET = "hrm.employees"
ACTING_OPS = ("insert", "update", "delete")
KNOWN_OPS = ("insert", "update", "delete", "select")
UPDATE_FIELDS = ["first_name", "last_name", "mobile_no", "emp_nid"]
VIEW_UPDATE_FIELDS = ["mobile_no"]
INSERT_FIELDS = [c for c in EMPLOYEE_COLUMNS if c != "employee_id"]


def keyed_requests(changes: DataFrame) -> DataFrame:
    """The requests with lower-cased, right-trimmed target and operation keys."""
    return changes.withColumn("_target", text_key("table_name")).withColumn("_op", text_key("op"))


def normalized_requests(changes: DataFrame) -> DataFrame:
    """One keyed row per change_id."""
    return keyed_requests(unique_by_key(changes, "change_id"))


def acting_requests(changes: DataFrame, ops: tuple[str, ...] = ACTING_OPS) -> DataFrame:
    reqs = normalized_requests(changes)
    return reqs.where((F.col("_target") == TARGET) & F.col("_op").isin(*ops))


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _too_long(cols: list[str]) -> Column:
    limits = LOAD_LENGTHS["employees"]
    return _any([F.coalesce(text_length(c) > limits[c], F.lit(False)) for c in cols if c in limits])


def field_reasons(op: Column, view: bool = False) -> list[tuple[str, Column]]:
    """Rules over the fields an insert or update writes, as (reason, broken) pairs.

    An insert writes every field (the national id is hidden, so NULL, when writing through the
    view); an update writes first name, last name, mobile and national id (only mobile through the
    view). NULL passes every rule except not_null.
    """
    ins, upd = op == "insert", op == "update"
    ins_cols = [c for c in INSERT_FIELDS if not (view and c == "emp_nid")]
    upd_cols = VIEW_UPDATE_FIELDS if view else UPDATE_FIELDS
    ins_required = ["first_name", "last_name", "joining_date_text", "mobile_no"]
    upd_required = [c for c in ["first_name", "last_name", "mobile_no"] if c in upd_cols]
    text = F.col("joining_date_text")
    bad_mobile = ~F.coalesce(mobile_ok("mobile_no"), F.lit(True))
    return [
        ("not_null", (ins & _any([F.col(c).isNull() for c in ins_required]))
         | (upd & _any([F.col(c).isNull() for c in upd_required]))),
        ("date", ins & text.isNotNull() & parse_request_date(text).isNull()),
        ("length", (ins & _too_long([c for c in ins_cols if c != "joining_date"]))
         | (upd & _too_long(upd_cols))),
        ("mobile", (ins | upd) & bad_mobile),
        ("email", ins & ~F.coalesce(email_ok("email_address"), F.lit(True))),
    ]


def _reason_array(pairs: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules as an array (empty when none).

    Built from concat_ws, which skips NULLs, and split, so the expression stays inside generated
    code (a lambda filter would be evaluated row by row by the interpreter).
    """
    text = F.concat_ws(",", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in pairs])
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ","))


def request_reasons(changes: DataFrame) -> DataFrame:
    """(change_id, reason) for every problem of every request, each request judged on its own.

    Copies of a request have the same problems, so only the short result is rid of repeats.
    """
    reqs = keyed_requests(changes)
    op = F.col("_op")
    pairs = [
        ("target", ~F.coalesce(F.col("_target") == TARGET, F.lit(False))),
        ("operation", ~F.coalesce(op.isin(*KNOWN_OPS), F.lit(False))),
        ("missing_id", op.isin("update", "delete", "select") & F.col("employee_id").isNull()),
        *field_reasons(op),
    ]
    return reqs.select("change_id", F.explode(_reason_array(pairs)).alias("reason")).distinct()


def with_faults(reqs: DataFrame, view: bool = False) -> DataFrame:
    """Acting requests plus ``_faults``: the field rules each breaks (empty when acceptable)."""
    return reqs.withColumn("_faults", _reason_array(field_reasons(F.col("_op"), view)))


def insert_rows(inserts: DataFrame, view: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Insert requests as staff rows: parsed joining date, national id hidden through the view."""
    nid = F.lit(None).cast("string") if view else F.col("emp_nid")
    return inserts.select("change_id", *(keep or []), "first_name", "last_name",
                          parse_request_date("joining_date_text").alias("joining_date"),
                          "present_address", "permanent_address", "mobile_no", "email_address",
                          nid.alias("emp_nid"))


def number_inserts(accepted: DataFrame, last_id: int) -> DataFrame:
    """Accepted insert rows numbered last_id+1, +2, ... in change_id order."""
    numbered = consecutive_ids(accepted, ["change_id"], last_id, out="employee_id")
    return numbered.select("change_id", *EMPLOYEE_COLUMNS)


@dataclass
class ChangeResult:
    employees: DataFrame          # next staff table, one row per employee
    audit: DataFrame              # change_id, nine columns, audit_action
    rejected: DataFrame           # change_id, reason
    applied_updates: DataFrame    # change_id, nine-column image after the update
    births: DataFrame             # employee_id, _birth (NULL for starting rows), nine columns
    deaths: DataFrame             # employee_id, _death
    inserted: DataFrame           # change_id, nine columns


def judged_requests(changes: DataFrame, view: bool = False, materialize: bool = True) -> DataFrame:
    """The requests that may act on staff, one row per change_id, with what they use and their ``_faults``.

    Only what is used later is written. Requests delivered more than once are found by their ids, and only
    these are compared and rid of copies; all others are written without a shuffle.
    """
    acting = keyed_requests(changes).where((F.col("_target") == TARGET) & F.col("_op").isin(*ACTING_OPS))
    used = acting.select("change_id", "_op", "employee_id", "joining_date_text", *[c for c in INSERT_FIELDS if c != "joining_date"])
    if not materialize:
        return with_faults(unique_by_key(used, "change_id"), view)
    again = acting.groupBy("change_id").count().where("count > 1").select(F.col("change_id").alias("_again"))
    again = materialize_df(again, "repeated-ids")
    same = F.col("change_id").eqNullSafe(F.col("_again"))
    once, copies = used.join(again, same, "left_anti"), used.join(again, same, "left_semi")
    return materialize_df(with_faults(once.union(unique_by_key(copies, "change_id")), view), "changes")


def apply_changes(start: DataFrame, rec: DataFrame, changes: DataFrame, last_id: int,
                  view: bool = False, materialize: bool = True) -> ChangeResult:
    """Apply the change log to staff rows (one row per id) in change_id order.

    ``view`` applies the requests through the staff view that hides the national id: inserts get
    a NULL national id and updates change only the mobile number. With ``materialize`` the pieces
    every output shares (judged requests, staff with their lifetimes, applied updates) are
    checkpointed once, so writing several outputs does not recompute the log.
    """
    return apply_judged(start, rec, judged_requests(changes, view, materialize), last_id, view, materialize)


def apply_judged(start: DataFrame, rec: DataFrame, reqs: DataFrame, last_id: int,
                 view: bool = False, materialize: bool = True) -> ChangeResult:
    """``apply_changes`` for requests that ``judged_requests`` gave."""
    keep = (lambda df: materialize_df(df, "changes")) if materialize else (lambda df: df)
    ok = F.size("_faults") == 0
    rejected = (reqs.where(~ok & F.col("_op").isin("insert", "update"))
                .select("change_id", F.explode("_faults").alias("reason")))
    inserted = number_inserts(insert_rows(reqs.where((F.col("_op") == "insert") & ok), view), last_id)
    births = (start.select(*EMPLOYEE_COLUMNS).withColumn("_birth", F.lit(None).cast("long"))
              .unionByName(inserted.withColumnRenamed("change_id", "_birth")))

    # Requests count on ids that exist at their moment (after the id's insert, if any). Deletes come first,
    # from ids alone, so that whole rows are joined and written once, with the lifetime known. Each join's
    # result is written before it is grouped or joined again, so that an id with very many requests can be split.
    # All sides grow with the log or the staff, so none is gathered to be broadcast.
    exists = F.col("_birth").isNull() | (F.col("change_id") > F.col("_birth"))
    deletes = reqs.where((F.col("_op") == "delete") & F.col("employee_id").isNotNull()).select("change_id", "employee_id")
    deletes = keep(deletes.join(births.select("employee_id", "_birth").hint("merge"), "employee_id").where(exists).select("employee_id", "change_id"))
    first = deletes.groupBy("employee_id").agg(F.min("change_id").alias("_death"))
    first = first.join(rec.select("employee_id").distinct().hint("merge"), "employee_id", "left_anti")
    people = keep(births.join(first.hint("merge"), "employee_id", "left"))
    deaths = people.where(F.col("_death").isNotNull()).select("employee_id", "_death").distinct()

    fields = VIEW_UPDATE_FIELDS if view else UPDATE_FIELDS
    updates = (reqs.where((F.col("_op") == "update") & F.col("employee_id").isNotNull() & ok)
               .select("change_id", "employee_id", *[F.col(c).alias("_new_" + c) for c in fields]))
    applied = keep(updates.join(people.drop(*fields).hint("merge"), "employee_id")
                   .where(exists & (F.col("_death").isNull() | (F.col("change_id") < F.col("_death"))))
                   .select("change_id", *[F.col("_new_" + c).alias(c) if c in fields else F.col(c) for c in EMPLOYEE_COLUMNS],
                           F.col("_death").isNotNull().alias("_dies")))

    def last_rows(dead: bool) -> DataFrame:
        """Staff as their last update left them: those who stay, or those deleted."""
        last = (applied.where(F.col("_dies") == dead).groupBy("employee_id")
                .agg(F.max_by(F.struct(*fields), F.col("change_id")).alias("_u")))
        rows = people.where(F.col("_death").isNotNull() if dead else F.col("_death").isNull())
        return rows.join(last.hint("merge"), "employee_id", "left").select(
            F.col("_death").alias("change_id"),
            *[F.when(F.col("_u").isNotNull(), F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
              for c in EMPLOYEE_COLUMNS])

    update_images = applied.drop("_dies")
    audit = (inserted.withColumn("audit_action", F.lit(AUDIT_INSERT))
             .unionByName(update_images.withColumn("audit_action", F.lit(AUDIT_UPDATE)))
             .unionByName(last_rows(True).withColumn("audit_action", F.lit(AUDIT_DELETE))))
    return ChangeResult(employees=last_rows(False).select(*EMPLOYEE_COLUMNS), audit=audit, rejected=rejected,
                        applied_updates=update_images, births=people.drop("_death"), deaths=deaths,
                        inserted=inserted)


def stamp_audit(audit: DataFrame, as_of) -> DataFrame:
    """Audit rows with their run time as audit_timestamp (no time zone)."""
    return audit.withColumn("audit_timestamp", ntz_literal(as_of))


def history_versions(result: ChangeResult) -> DataFrame:
    """Each state a staff record held, with the requests that opened and closed it.

    Version 1 is the starting row (opened by nothing) or the inserted row (opened by its insert);
    each applied update opens the next version. Versions are numbered per id with the bucketed
    numbering, so an id with a very long history is still spread over tasks.
    """
    first = result.births.select("employee_id", F.lit(1).alias("version"),
                                 F.col("_birth").alias("from_change_id"), *INSERT_FIELDS)
    ups = number_rows(result.applied_updates, ["employee_id"], ["change_id"], out="_k")
    later = ups.select("employee_id", (F.col("_k") + 1).cast("int").alias("version"),
                       F.col("change_id").alias("from_change_id"), *INSERT_FIELDS)
    versions = first.unionByName(later)
    nxt = later.select("employee_id", (F.col("version") - 1).alias("version"),
                       F.col("from_change_id").alias("_next"))
    out = (versions.join(nxt, ["employee_id", "version"], "left")
           .join(result.deaths, "employee_id", "left")
           .withColumn("to_change_id", F.coalesce(F.col("_next"), F.col("_death"))))
    return out.select("employee_id", F.col("version").cast("int").alias("version"), "from_change_id",
                      "to_change_id", *INSERT_FIELDS,
                      F.col("to_change_id").isNull().alias("is_current"))


def answer_selects(result: ChangeResult, changes: DataFrame) -> DataFrame:
    """The staff record that each select request named, as it stood when the request arrived.

    Every state of a record is put in change_id order with the requests on its id; the latest state before
    a request is a running maximum, which stays spread over tasks for an id that very many requests name.
    """
    versions = history_versions(result)
    state = lambda at, found, *fields: F.struct(at.alias("at"), found.alias("found"), *fields)
    starts = versions.select("employee_id", F.col("from_change_id").alias("change_id"),
                             state(F.col("from_change_id"), F.lit(True), *INSERT_FIELDS).alias("state"))
    blank = [F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in INSERT_FIELDS]
    ends = result.deaths.select("employee_id", F.col("_death").alias("change_id"), state(F.col("_death"), F.lit(False), *blank).alias("state"))
    asked = acting_requests(changes.select("change_id", "table_name", "op", "employee_id"), ("select",)).where("employee_id IS NOT NULL")
    asked = asked.select("employee_id", "change_id", F.lit(None).cast(ends.schema["state"].dataType).alias("state"))
    seen = prefix_max(starts.union(ends).union(asked).withColumn("asks", F.col("state").isNull()), ["change_id"], "state", "last", ["employee_id"], wanted="asks")
    return seen.select("change_id", "employee_id", F.coalesce("last.found", F.lit(False)).alias("found"), *[F.col(f"last.{c}") for c in INSERT_FIELDS])


def merge_history(history: DataFrame, run: DataFrame) -> DataFrame:
    """Merge a later run's versions into an existing history table.

    The run starts from the staff table the history ends in, so a run's version 1 of an id that
    history already holds continues that id's open version: it takes over the open version's number
    and opening request, and its later versions are numbered on from there. Ids that the run does
    not hold keep their versions.
    """
    open_rows = history.where(F.col("is_current")).select(
        "employee_id", (F.col("version") - 1).alias("_shift"), F.col("from_change_id").alias("_from"))
    held = run.select("employee_id").distinct()
    kept = history.where(~F.col("is_current")).unionByName(
        history.where(F.col("is_current")).join(held, "employee_id", "left_anti").select(*history.columns))
    shifted = (run.join(open_rows, "employee_id", "left")
               .withColumn("version", (F.col("version") + F.coalesce(F.col("_shift"), F.lit(0))).cast("int"))
               .withColumn("from_change_id",
                           F.when((F.col("_shift").isNotNull()) & (F.col("version") == F.col("_shift") + 1),
                                  F.col("_from")).otherwise(F.col("from_change_id")))
               .select(*history.columns))
    return kept.unionByName(shifted)


# ---------------------------------------------------------------------------------------------
# Single-kind jobs over the change log.

def assign_insert_ids(changes: DataFrame, last_id: int) -> DataFrame:
    inserts = acting_requests(changes.select("change_id", "table_name", "op"), ("insert",)).select("change_id")
    return consecutive_ids(inserts, ["change_id"], last_id, out="employee_id")


def accepted_inserts(changes: DataFrame, view: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted insert rows, refused (change_id, reason)) of the insert requests."""
    reqs = with_faults(acting_requests(changes, ("insert",)), view)
    ok = F.size("_faults") == 0
    refused = reqs.where(~ok).select("change_id", F.explode("_faults").alias("reason"))
    return insert_rows(reqs.where(ok), view), refused


def insert_with_ids(emp: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert requests under the ids they carry; refuse taken ids and rule breakers.

    The first valid candidate (by change_id) of an id wins, picked by a grouped min_by.
    """
    reqs = with_faults(acting_requests(changes, ("insert",)), False).where(F.col("employee_id") > 0)
    ok = F.size("_faults") == 0
    taken = emp.select("employee_id").distinct()
    valid = reqs.where(ok).join(taken, "employee_id", "left_anti")
    rows = insert_rows(valid.withColumnRenamed("employee_id", "_eid"), False,
                       keep=["_eid"]).withColumnRenamed("_eid", "employee_id")
    winners = (rows.groupBy("employee_id")
               .agg(F.min_by(F.struct(*[c for c in rows.columns if c != "employee_id"]),
                             F.col("change_id")).alias("_w")))
    inserted = winners.select(F.col("_w.change_id").alias("change_id"), "employee_id",
                              *[F.col("_w." + c).alias(c) for c in INSERT_FIELDS])
    refused_rules = reqs.where(~ok).select("change_id", F.explode("_faults").alias("reason"))
    refused_taken = (reqs.where(ok).join(taken, "employee_id", "left_semi")
                     .select("change_id", F.lit("id_taken").alias("reason")))
    refused_later = (reqs.where(ok).join(taken, "employee_id", "left_anti").select("change_id")
                     .join(inserted.select("change_id"), "change_id", "left_anti")
                     .select("change_id", F.lit("id_taken").alias("reason")))
    return inserted, refused_rules.unionByName(refused_taken).unionByName(refused_later)


def update_employees(emp: DataFrame, changes: DataFrame) -> DataFrame:
    """The last valid update of each id sets four columns on every staff row of that id."""
    bad = request_reasons(changes).select("change_id").distinct()
    ups = (acting_requests(changes, ("update",)).join(bad, "change_id", "left_anti")
           .where(F.col("employee_id").isNotNull()))
    last = (ups.groupBy("employee_id")
            .agg(F.max_by(F.struct(*UPDATE_FIELDS), F.col("change_id")).alias("_u")))
    rows = distinct_rows(emp).join(last, "employee_id", "left")
    return rows.select(*[F.when(F.col("_u").isNotNull(), F.col("_u." + c)).otherwise(F.col(c)).alias(c)
                         if c in UPDATE_FIELDS else F.col(c) for c in EMPLOYEE_COLUMNS])


def delete_requests(changes: DataFrame) -> DataFrame:
    return (acting_requests(changes, ("delete",)).where(F.col("employee_id").isNotNull())
            .groupBy("employee_id").agg(F.min("change_id").alias("change_id")))


def guard_bulk_changes(changes: DataFrame, span_seconds: int = 600, max_rows: int = 1) -> DataFrame:
    """Refuse every request of a statement (requests in one span from midnight) over max_rows.

    Statement sizes come from a grouped count joined back, not a window, so a busy span is counted
    map-side.
    """
    reqs = acting_requests(changes.select("change_id", "change_ts", "table_name", "op")).select("change_id", "change_ts")
    ts = F.col("change_ts")
    # Wall-clock seconds since midnight, from the fields of the zone-less time (no zone involved).
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    day = F.to_date(ts).cast("timestamp_ntz")
    start = day + F.make_dt_interval(secs=(F.floor(secs / span_seconds) * span_seconds).cast("decimal(18,6)"))
    stamped = reqs.withColumn("statement_start", start)
    # Written out, so that the join can split a span with very many requests.
    sizes = materialize_df(stamped.groupBy("statement_start").agg(F.count(F.lit(1)).alias("_n")), "statement-sizes")
    return (stamped.join(sizes, "statement_start")
            .select("change_id", "statement_start",
                    F.when(F.col("_n") > max_rows, "refused").otherwise("allowed").alias("decision")))


def insert_defaults(changes: DataFrame, omitted: set[str] | frozenset = frozenset({"present_address"})) -> DataFrame:
    """Insert requests with declared defaults for omitted fields: present address 'UNKNOWN'."""
    needed = ["change_id", "table_name", "op", "first_name", "last_name", "present_address", "permanent_address"]
    reqs = normalized_requests(changes.select(*needed)).where(F.col("_op") == "insert")
    defaults = {"present_address": F.lit("UNKNOWN")}
    cols = []
    for c in ["first_name", "last_name", "present_address", "permanent_address"]:
        if c in omitted:
            cols.append(defaults.get(c, F.lit(None).cast("string")).alias(c))
        else:
            cols.append(F.col(c))
    return reqs.select("change_id", *cols)

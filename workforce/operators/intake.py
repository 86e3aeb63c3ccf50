"""Taking rows in: mending the contact details of rejected staff, and taking over another office's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.operators.ordinals import consecutive_ids
from workforce.operators.tables import DEFAULTS
from workforce.schemas import FOREIGN_KEYS, KEY, SCHEMAS
from workforce.sources.tables import materialize

# Parents come before the tables that refer to them.
TAKEOVER_ORDER = ("departments", "designations", "job_locations", "employees", "recruitment_info", "salary_sheet")


def mend_contacts(emp: DataFrame) -> DataFrame:
    """Staff rows with mobile numbers put in the declared form, and a lone " at " in addresses read as "@".

    A number is mended if its digits, without a leading 880, are 11 and begin with 01. All other values stay
    as they are, so mending twice changes nothing.
    """
    digits = F.regexp_replace(F.regexp_replace("mobile_no", "[^0-9]", ""), "^880", "")
    form = F.concat_ws(" ", F.substring(digits, 1, 5), F.substring(digits, 6, 3), F.substring(digits, 9, 3))
    email, at = F.col("email_address"), F.instr("email_address", " at ")
    return emp.withColumns({
        "mobile_no": F.when(digits.rlike("^01[0-9]{9}$"), form).otherwise(F.col("mobile_no")),
        "email_address": F.when((F.instr(email, "@") == 0) & (at > 0), F.overlay(email, F.lit("@"), at, F.lit(4))).otherwise(email)})


def take_over(theirs: dict[str, DataFrame], last_ids: dict[str, int]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Another office's six tables under new ids, and the list of old and new ids.

    Ids follow ``last_ids``, the largest of each of our tables, in order of the old ones. References name
    the new ids of the rows that they named. Columns that their tables lack get the declared default, or
    NULL. The list has table_name, old_id, new_id and the new references of postings and pay rows.
    """
    added, listed, new_ids = {}, [], {}
    references = ["employee_id", "department_id", "designation_id", "location_id"]
    for name in TAKEOVER_ORDER:
        key, rows = KEY[name], theirs[name]
        rows = consecutive_ids(rows, [key], last_ids[name], out="_new_id")
        held = []
        for _, column, parent, _ in [fk for fk in FOREIGN_KEYS if fk[0] == name]:
            ids = new_ids[parent].select(F.col("old_id").alias(f"_old_{column}"), F.col("new_id").alias(f"_new_{column}"))
            rows = rows.join(ids, rows[column] == ids[f"_old_{column}"], "left").drop(f"_old_{column}")
            held.append(column)
        # Written out, so that the next tables' joins can split an id that very many rows name.
        rows = materialize(rows, "renumbered-rows")
        new_ids[name] = materialize(rows.select(F.col(key).alias("old_id"), F.col("_new_id").alias("new_id")), "new-ids")
        value = lambda f: (F.col("_new_id") if f.name == key else F.col(f"_new_{f.name}") if f.name in held
                           else F.col(f.name) if f.name in theirs[name].columns else F.lit(DEFAULTS.get(name, {}).get(f.name)))
        added[name] = rows.select(*[value(f).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
        listed.append(rows.select(F.lit(name).alias("table_name"), F.col(key).alias("old_id"), F.col("_new_id").alias("new_id"),
                                  *[(F.col(f"_new_{c}") if c in held else F.lit(None)).cast("long").alias(c) for c in references]))
    every = listed[0]
    for rows in listed[1:]:
        every = every.union(rows)
    return added, every

"""Duplicate detection: repeated requests, shared numbers and probable same-person groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.text import digits_only
from workforce.operators.components import connected_components
from workforce.sources.tables import materialize


def repeated_change_requests(changes: DataFrame) -> DataFrame:
    """change_ids held by two or more rows: copies, and how many of them differ."""
    per_row = changes.groupBy(*changes.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("change_id").agg(F.sum("_n").alias("copies"),
                                              F.count(F.lit(1)).alias("differing"))
    return per_id.where(F.col("copies") >= 2).select("change_id", F.col("copies").cast("long"),
                                                      F.col("differing").cast("long"))


def shared_mobile_numbers(emp: DataFrame) -> DataFrame:
    pairs = emp.select(F.rtrim("mobile_no").alias("mobile_no"), "employee_id").distinct()
    return (pairs.groupBy("mobile_no").agg(F.count(F.lit(1)).alias("holders"),
                                           F.min("employee_id").alias("first_holder"))
            .where(F.col("holders") >= 2))


def identity_keys(emp: DataFrame) -> DataFrame:
    """(employee_id, key) for each normalised contact detail that can link two staff ids.

    Mobile: its ASCII digits, a leading '880' dropped, if at least 11 remain. National id: its
    digits, if at least 10. Email: lower-cased and trimmed, if it has an '@'.
    """
    digits = digits_only("mobile_no")
    mobile = F.when(digits.startswith("880"), F.substring(digits, 4, 1 << 20)).otherwise(digits)
    nid = digits_only("emp_nid")
    email = F.lower(F.trim(F.col("email_address")))
    keys = F.array(
        F.when(F.char_length(mobile) >= 11, F.concat(F.lit("m:"), mobile)),
        F.when(F.char_length(nid) >= 10, F.concat(F.lit("n:"), nid)),
        F.when(F.instr(email, "@") > 0, F.concat(F.lit("e:"), email)))
    return (emp.select("employee_id", F.explode(keys).alias("key"))
            .where(F.col("key").isNotNull() & F.col("employee_id").isNotNull()).distinct())


def duplicate_person_groups(emp: DataFrame) -> DataFrame:
    """Staff ids linked (transitively) by a shared mobile, national id or email; groups of 2+."""
    keys = materialize(identity_keys(emp), "identity-keys")
    first = materialize(keys.groupBy("key").agg(F.min("employee_id").alias("first")), "identity-key-holders")
    comps = (connected_components(keys.join(first, "key").select("employee_id", "first"))
             .withColumnRenamed("node", "employee_id"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes.where(F.col("group_size") >= 2), "component")
            .select("employee_id", F.col("component").alias("group_id"),
                    F.col("group_size").cast("long")))

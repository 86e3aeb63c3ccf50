"""Zone-less request times keep their wall-clock values whatever the session time zone is.

The requests are made up; 2024-03-10 02:30 does not exist in New York, which is the point.
"""

import datetime as dt

import pytest

from workforce.operators.changes import guard_bulk_changes, stamp_audit
from workforce.operators.columns import stamp_load_times
from workforce.schemas import SCHEMAS
from workforce.streaming.activity import hourly_counts


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wall_clock_values_survive_a_dst_zone(new_york):
    spark = new_york
    rows = [(1, dt.datetime(2024, 3, 10, 3, 15), "hrm.Employees", "Update", 1001),
            (2, dt.datetime(2024, 3, 10, 2, 30), "hrm.Employees", "Update", 1001),
            (3, dt.datetime(2024, 11, 3, 1, 45), "hrm.Employees", "Delete", 1002)]
    df = spark.createDataFrame([r + (None,) * 8 for r in rows], SCHEMAS["employee_changes"])
    spans = {r.change_id: r.statement_start for r in guard_bulk_changes(df).collect()}
    assert spans == {1: dt.datetime(2024, 3, 10, 3, 10), 2: dt.datetime(2024, 3, 10, 2, 30),
                     3: dt.datetime(2024, 11, 3, 1, 40)}
    hours = sorted(tuple(r) for r in hourly_counts(df).collect())
    assert hours == [(dt.datetime(2024, 3, 10, 2, 0), 1), (dt.datetime(2024, 3, 10, 3, 0), 1),
                     (dt.datetime(2024, 11, 3, 1, 0), 1)]
    stamped = stamp_audit(spark.createDataFrame([(1,)], "change_id long"), dt.datetime(2024, 3, 10, 2, 30))
    assert stamped.first().audit_timestamp == dt.datetime(2024, 3, 10, 2, 30)
    emp = spark.createDataFrame([(1, "A") + (None,) * 7], SCHEMAS["employees"])
    loaded = stamp_load_times(emp, dt.datetime(2024, 3, 1, 20, 30, tzinfo=dt.timezone.utc), "Asia/Dhaka").first()
    assert (loaded.loaded_local, loaded.loaded_utc) == (dt.datetime(2024, 3, 2, 2, 30), dt.datetime(2024, 3, 1, 20, 30))

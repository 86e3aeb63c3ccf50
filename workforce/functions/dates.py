"""Date and time text in the source system's forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workforce.functions.text import col

MONTH_FIRST = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Fixed text styles for dates, numbered as the source system numbers them.
DATE_STYLES = {1: "MM/dd/yy", 2: "yy.MM.dd", 3: "dd/MM/yy", 4: "dd.MM.yy", 5: "dd-MM-yy",
               6: "dd MMM yy"}


def parse_request_date(c: str | Column) -> Column:
    """A date text read month first (M/d/yyyy) or as yyyy-MM-dd, outer blanks ignored.

    NULL unless the text has one of the two shapes and names a real calendar day; day-first
    readings are never tried.
    """
    t = F.trim(col(c))
    return (F.when(t.rlike(MONTH_FIRST), F.try_to_date(t, "M/d/yyyy"))
            .when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd")))


def default_datetime_text(c: str | Column) -> Column:
    """'Mon dd yyyy hh:mmAM' with day and hour right-aligned by blanks; seconds dropped."""
    ts = col(c)
    return F.concat(
        F.date_format(ts, "MMM"), F.lit(" "), F.lpad(F.date_format(ts, "d"), 2, " "), F.lit(" "),
        F.date_format(ts, "yyyy"), F.lit(" "), F.lpad(F.date_format(ts, "h"), 2, " "), F.lit(":"),
        F.date_format(ts, "mm"), F.date_format(ts, "a"))


def date_style(c: str | Column, style: int) -> Column:
    return F.date_format(col(c), DATE_STYLES[style])


def month_name(c: str | Column) -> Column:
    """Full English month name."""
    return F.date_format(col(c), "MMMM")


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal with exactly the given wall-clock value.

    Built from text: a Python datetime literal would be read as an instant in the process's zone
    and then shown in the session's zone.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if getattr(value, "tzinfo", None) is not None:
        raise ValueError("pass a wall-clock time without a zone")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")

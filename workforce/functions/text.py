"""Text rules of the source system.

Text compares without case and trailing blanks; leading blanks count. Every comparison, grouping
and partitioning on text goes through ``text_key`` so that rule lives in one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared mobile form: '01', three digits, a blank, three digits, a blank, three digits.
MOBILE_FORM = r"\A01[0-9]{3} [0-9]{3} [0-9]{3}\z"
# The staging form also forbids 0 as the third digit.
MOBILE_FORM_STRICT = r"\A01[1-9][0-9]{2} [0-9]{3} [0-9]{3}\z"
# A number: optional sign, digits with at most one point, optional exponent.
NUMERIC_FORM = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: str | Column) -> Column:
    """Comparison key: lower case, trailing blanks removed."""
    return F.lower(F.rtrim(col(c)))


def text_length(c: str | Column) -> Column:
    """Characters after trailing blanks are removed."""
    return F.char_length(F.rtrim(col(c)))


def mobile_ok(c: str | Column, strict: bool = False) -> Column:
    """True when the number has the declared form; NULL stays NULL (a rule passes on NULL)."""
    return F.rtrim(col(c)).rlike(MOBILE_FORM_STRICT if strict else MOBILE_FORM)


def email_ok(c: str | Column) -> Column:
    return F.instr(col(c), "@") > 0


def is_numeric_text(c: str | Column) -> Column:
    """1 when the text (outer blanks removed) reads as a number, else 0; NULL gives 0."""
    return F.coalesce(F.trim(col(c)).rlike(NUMERIC_FORM), F.lit(False)).cast("int")


def like_pattern_regex(pattern: str) -> str:
    """A LIKE pattern ('%' any run, '_' one character, no escape) as an anchored Java regex."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
    return "(?s)\\A" + "".join(out) + "\\z"


def matches_like(c: str | Column, pattern: str, ignore_case: bool = False) -> Column:
    """Whole-text LIKE match with no escape character.

    A pattern that is a plain prefix followed by '%' becomes ``startswith``, which Parquet can use
    as a pushed filter; other patterns become an anchored regular expression.
    """
    column = col(c)
    body = pattern[:-1] if pattern.endswith("%") else None
    if not ignore_case and body is not None and "%" not in body and "_" not in body:
        return column.startswith(body)
    if ignore_case:
        return F.lower(column).rlike(like_pattern_regex(pattern.lower()))
    return column.rlike(like_pattern_regex(pattern))


def text_before(c: str | Column, marker: str) -> Column:
    """Characters before the first case-insensitive occurrence of marker; NULL if absent."""
    column = col(c)
    pos = F.instr(F.lower(column), marker.lower())
    return F.when(pos > 0, F.substring(column, F.lit(1), pos - 1))


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col(c), "[^0-9]", "")

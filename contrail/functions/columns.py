"""Scalar column expressions.

Every helper returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cancellation codes and the reason each stands for.
CANCELLATION_REASONS = {"A": "Carrier", "B": "Weather", "C": "NAS", "D": "Security"}

# Label given to a cancelled row whose code is missing or outside A-D.
UNKNOWN_REASON = "Unknown"

# Delay cause labels and the flights column holding each cause's minutes.
DELAY_CAUSES = [
    ("carrier", "carrier_delay"),
    ("weather", "weather_delay"),
    ("nas", "nas_delay"),
    ("security", "security_delay"),
    ("late_aircraft", "late_aircraft_delay"),
]

# Tail numbers that do not identify an aircraft.
PLACEHOLDER_TAILS = ["0", "UNKNOW"]

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Text with surrounding spaces and carriage returns removed."""
    return F.btrim(col_of(c), F.lit(" \r"))


def parse_int(c: Column | str, to: str = "int") -> Column:
    """Strictly parse text as an integer: optional sign and digits only,
    after trimming spaces and carriage returns. Anything else, including
    ``NA``, empty text, a decimal point or a missing field, is null."""
    t = strip_blanks(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast(to))


def is_missing_text(c: Column | str) -> Column:
    """True for text that stands for a missing value: empty or NA in any case."""
    t = col_of(c)
    return (t == "") | (F.upper(t) == "NA")


def is_cancelled(flag: Column | str = "cancelled") -> Column:
    """A flight counts as cancelled unless its flag equals 0; null counts."""
    return ~col_of(flag).eqNullSafe(F.lit(0))


def reason_of(code: Column | str = "cancellation_code", unknown: str | None = None) -> Column:
    """Reason for an upper-cased, untrimmed cancellation code.

    Codes outside A-D (or null) give ``unknown``; pass None to leave them
    null so the row can be dropped."""
    c = F.upper(col_of(code))
    expr = None
    for letter, reason in CANCELLATION_REASONS.items():
        expr = (F.when(c == letter, F.lit(reason)) if expr is None
                else expr.when(c == letter, F.lit(reason)))
    return expr.otherwise(F.lit(unknown))


def dep_hour(crs_dep_time: Column | str = "crs_dep_time") -> Column:
    """Scheduled departure hour 0-23; 2400 counts as hour 0."""
    return F.pmod(F.floor(col_of(crs_dep_time) / 100), F.lit(24)).cast("int")


def flight_date(year="year", month="month", day="day_of_month") -> Column:
    """Calendar date of a flight from its year, month and day parts; null
    for a day that does not exist (such as February 30) instead of failing
    the job."""
    y, m, d = col_of(year), col_of(month), col_of(day)
    first = F.make_date(y, m, F.lit(1))
    return F.when(m.between(1, 12) & y.between(1, 9999),
                  F.when(d.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, d - 1)))


def is_known_tail(tail: Column | str = "tail_num") -> Column:
    """True when the tail number identifies an aircraft."""
    t = col_of(tail)
    return t.isNotNull() & ~t.isin(*PLACEHOLDER_TAILS)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows in the group for which ``cond`` is true."""
    return F.count_if(cond).cast("bigint")

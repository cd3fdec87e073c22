"""Row filters. Each one is a plain predicate, so Catalyst pushes it into
the Parquet scan where the column is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import is_cancelled, is_known_tail

# Inclusive year range the on-time studies cover.
STUDY_START, STUDY_END = 1998, 2008


def with_arrival_delay(flights: DataFrame) -> DataFrame:
    """Rows whose arrival delay is known."""
    return flights.where(F.col("arr_delay").isNotNull())


def with_both_delays(flights: DataFrame) -> DataFrame:
    """Rows where both arrival and departure delay are known."""
    return flights.where(F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull())


def cancelled_flights(flights: DataFrame) -> DataFrame:
    """Rows whose cancelled flag is anything but 0, a null flag included."""
    return flights.where(is_cancelled("cancelled"))


def select_years(flights: DataFrame, start: int = STUDY_START, end: int = STUDY_END) -> DataFrame:
    """Rows whose year lies in [start, end]."""
    return flights.where(F.col("year").between(start, end))


def with_known_tail(flights: DataFrame) -> DataFrame:
    """Rows whose tail number identifies an aircraft."""
    return flights.where(is_known_tail("tail_num"))


def project_delays(flights: DataFrame, key: str, *measures: str) -> DataFrame:
    """The grouping key and the delay measures a report needs (arrival
    delay by default); the Parquet scan then reads only those columns."""
    return flights.select(key, *(measures or ("arr_delay",)))

"""Cancellation reports over the loaded flight history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import cancellations as C
from contrail.session import run_folder
from contrail.sinks.writers import write_bins
from contrail.sources.tables import flights

_REASON = ("CASE upper(cancellation_code) WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' "
           "WHEN 'C' THEN 'NAS' WHEN 'D' THEN 'Security' {otherwise} END")
_KNOWN = _REASON.format(otherwise="")
_WITH_UNKNOWN = _REASON.format(otherwise="ELSE 'Unknown'")
_CANCELLED = "cancelled IS DISTINCT FROM 0"


def cancellation_counts_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled flights per reason; unknown codes are not counted."""
    return C.counts_by_reason(flights(spark, tables_dir))


CANCELLATION_COUNTS_BY_REASON_SQL = f"""
SELECT reason, COUNT(*) AS n_cancelled
FROM (SELECT {_KNOWN} AS reason FROM flights WHERE {_CANCELLED}) WHERE reason IS NOT NULL
GROUP BY reason
"""

BIN_COLUMNS = ["year", "month", "day_of_month", "carrier", "flight_num", "origin", "dest",
               "cancelled", "cancellation_code", "source_file", "loaded_at", "reason"]


def cancellation_bins(flights_df: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Cancelled rows with a known reason. With ``out_dir`` every bin is
    written to its own ``reason=...`` folder with all flight columns; the
    write is map-only (no shuffle)."""
    binned = C.label_cancellations(flights_df)
    if out_dir:
        write_bins(binned, out_dir, "reason")
    return binned


def cancellation_bins_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the history's cancelled flights into four reason bins, written
    as separate folders, and return the binned rows."""
    out = out_dir or run_folder(spark, "cancellation_bins_history")
    binned = cancellation_bins(flights(spark, tables_dir), out)
    return spark.read.schema(binned.schema).parquet(out).select(*BIN_COLUMNS)


CANCELLATION_BINS_HISTORY_SQL = f"""
SELECT * FROM (
  SELECT year, month, day_of_month, carrier, flight_num, origin, dest, cancelled, cancellation_code,
         source_file, loaded_at, {_KNOWN} AS reason FROM flights WHERE {_CANCELLED})
WHERE reason IS NOT NULL
"""


def cancellations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations per calendar month and reason, unknown codes grouped."""
    return C.counts_by_reason(flights(spark, tables_dir), "month", keep_unknown=True)


CANCELLATIONS_BY_MONTH_SQL = f"""
SELECT month, {_WITH_UNKNOWN} AS reason, COUNT(*) AS n_cancelled FROM flights WHERE {_CANCELLED}
GROUP BY 1, 2
"""


def cancellations_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations per carrier and reason, unknown codes grouped."""
    return C.counts_by_reason(flights(spark, tables_dir), "carrier", keep_unknown=True)


CANCELLATIONS_BY_CARRIER_SQL = f"""
SELECT carrier, {_WITH_UNKNOWN} AS reason, COUNT(*) AS n_cancelled FROM flights WHERE {_CANCELLED}
GROUP BY 1, 2
"""


def cancellation_reason_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, each reason's count and share of the year's cancellations."""
    return C.reason_share_by_year(flights(spark, tables_dir))


CANCELLATION_REASON_SHARE_BY_YEAR_SQL = f"""
WITH g AS (SELECT year, {_WITH_UNKNOWN} AS reason, COUNT(*) AS n_cancelled FROM flights
           WHERE {_CANCELLED} GROUP BY 1, 2)
SELECT year, reason, n_cancelled, n_cancelled / SUM(n_cancelled) OVER (PARTITION BY year) AS share FROM g
"""


def cancellation_rate_by_airport_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled share of departures per origin, year and month."""
    return C.cancellation_rate_by_airport_month(flights(spark, tables_dir))


CANCELLATION_RATE_BY_AIRPORT_MONTH_SQL = f"""
SELECT origin, year, month, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE {_CANCELLED}) AS n_cancelled,
       COUNT(*) FILTER (WHERE {_CANCELLED}) / COUNT(*) AS cancel_rate
FROM flights GROUP BY origin, year, month
"""


def storm_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-days where at least half of five or more departures were cancelled."""
    return C.storm_days(flights(spark, tables_dir))


STORM_DAYS_SQL = f"""
WITH g AS (SELECT origin, make_date(year, month, day_of_month) AS flight_date, COUNT(*) AS n_rows,
                  COUNT(*) FILTER (WHERE {_CANCELLED}) AS n_cancelled FROM flights GROUP BY 1, 2)
SELECT origin, flight_date, n_rows, n_cancelled, n_cancelled / n_rows AS cancel_rate FROM g
WHERE n_rows >= 5 AND n_cancelled * 2 >= n_rows
"""

"""Cancellation reasons, bins and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import UNKNOWN_REASON, count_where, flight_date, is_cancelled, ratio, reason_of
from contrail.operators.filters import cancelled_flights


def label_cancellations(flights: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Cancelled rows with a ``reason`` from their code (A Carrier,
    B Weather, C NAS, D Security, either case, untrimmed). Other codes are
    labelled Unknown when ``keep_unknown``; otherwise they are dropped."""
    labelled = cancelled_flights(flights).withColumn(
        "reason", reason_of("cancellation_code", UNKNOWN_REASON if keep_unknown else None))
    return labelled if keep_unknown else labelled.where(F.col("reason").isNotNull())


def counts_by_reason(flights: DataFrame, *keys: str, keep_unknown: bool = False) -> DataFrame:
    """Cancelled rows per key and reason."""
    return (label_cancellations(flights, keep_unknown).groupBy(*keys, "reason")
            .agg(F.count("*").alias("n_cancelled")))


def reason_share_by_year(flights: DataFrame) -> DataFrame:
    """Per year, each reason's cancellations and share of the year's total."""
    per = counts_by_reason(flights, "year", keep_unknown=True)
    total = F.sum("n_cancelled").over(Window.partitionBy("year"))
    return per.withColumn("share", F.col("n_cancelled") / total)


def cancellation_rate_by_airport_month(flights: DataFrame) -> DataFrame:
    """Cancelled share of departures per origin, year and month."""
    agg = flights.groupBy("origin", "year", "month").agg(
        F.count("*").alias("n_rows"), count_where(is_cancelled()).alias("n_cancelled"))
    return agg.withColumn("cancel_rate", ratio(F.col("n_cancelled"), F.col("n_rows")))


def storm_days(flights: DataFrame, min_rows: int = 5) -> DataFrame:
    """Origin-days with at least ``min_rows`` departures of which at least
    half were cancelled."""
    agg = flights.groupBy("origin", flight_date().alias("flight_date")).agg(
        F.count("*").alias("n_rows"), count_where(is_cancelled()).alias("n_cancelled"))
    return (agg.where((F.col("n_rows") >= min_rows) & (F.col("n_cancelled") * 2 >= F.col("n_rows")))
            .withColumn("cancel_rate", ratio(F.col("n_cancelled"), F.col("n_rows"))))

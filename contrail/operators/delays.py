"""Delay aggregates over flight records.

All of these are one scan and one ``groupBy``: Spark aggregates partially
inside each scan task before the shuffle, so a hub airport or a dominant
carrier is reduced to one partial row per task and never skews a reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import (DELAY_CAUSES, count_where, dep_hour, flight_date,
                                        is_cancelled, ratio)
from contrail.operators.filters import with_arrival_delay, with_both_delays
from contrail.operators.ranking import competition_rank, positions, top_k, top_k_per_group

# Arrival delay, in minutes, at which a flight counts as late.
LATE_MINUTES = 15

# Arrival delay, in minutes, that counts as a long wait.
LONG_WAIT_MINUTES = 60


def _causes_long(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and cause from per-cause columns named ``_m_<cause>``."""
    pairs = F.array(*[F.struct(F.lit(cause).alias("cause"), F.col(f"_m_{cause}").alias("minutes"))
                      for cause, _ in DELAY_CAUSES])
    return df.select(*keys, F.inline(pairs))


def total_arrival_delay(flights: DataFrame, *keys: str | Column) -> DataFrame:
    """Signed sum of arrival delay per key, over rows with a known delay.
    A key whose rows all lack the delay has no row."""
    return (with_arrival_delay(flights).groupBy(*keys)
            .agg(F.sum("arr_delay").cast("bigint").alias("total_arr_delay")))


def ranked_destinations(flights: DataFrame) -> DataFrame:
    """Every destination with its place by total arrival delay, largest
    first, ties by code."""
    totals = total_arrival_delay(flights, "dest")
    return positions(totals, [F.desc("total_arr_delay"), F.asc("dest")], "position").select(
        "position", "dest", "total_arr_delay")


def top_destinations(flights: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` destinations with the largest summed arrival delay, with
    ``delay_rank`` 1..k (ties by code)."""
    totals = total_arrival_delay(flights, "dest")
    return top_k(totals, [F.desc("total_arr_delay"), F.asc("dest")], k, "delay_rank")


def carrier_summary(flights: DataFrame, key: str = "carrier") -> DataFrame:
    """Arrival and departure delay extremes, departure delay mean, count and
    exact departure delay sum per carrier, over rows with both delays."""
    agg = with_both_delays(flights).groupBy(key).agg(
        F.min("arr_delay").alias("min_arr_delay"),
        F.max("arr_delay").alias("max_arr_delay"),
        F.min("dep_delay").alias("min_dep_delay"),
        F.max("dep_delay").alias("max_dep_delay"),
        F.count("*").alias("n_flights"),
        F.sum("dep_delay").cast("bigint").alias("sum_dep_delay"),
    )
    return agg.select(key, "min_arr_delay", "max_arr_delay", "min_dep_delay", "max_dep_delay",
                      (F.col("sum_dep_delay") / F.col("n_flights")).alias("avg_dep_delay"),
                      "n_flights", "sum_dep_delay")


def merge_carrier_summaries(parts: DataFrame) -> DataFrame:
    """Combine partial carrier summaries into one per carrier.

    ``parts`` has carrier, the four extremes, ``n_flights`` and
    ``sum_dep_delay`` (a double where only a mean was kept). Minimums and
    maximums combine directly; the mean is the summed departure delay over
    the summed count, so any split of the rows merges to the same result."""
    agg = parts.groupBy("carrier").agg(
        F.min("min_arr_delay").alias("min_arr_delay"),
        F.max("max_arr_delay").alias("max_arr_delay"),
        F.min("min_dep_delay").alias("min_dep_delay"),
        F.max("max_dep_delay").alias("max_dep_delay"),
        F.sum("sum_dep_delay").alias("_sum"),
        F.sum("n_flights").cast("bigint").alias("n_flights"),
    )
    return agg.select("carrier", "min_arr_delay", "max_arr_delay", "min_dep_delay",
                      "max_dep_delay", (F.col("_sum") / F.col("n_flights")).alias("avg_dep_delay"),
                      "n_flights")


def ranked_carriers(flights: DataFrame) -> DataFrame:
    """Carriers by mean departure delay, lowest first; equal means share a rank."""
    s = carrier_summary(flights).select("carrier", "avg_dep_delay", "n_flights")
    return competition_rank(s, [], [F.asc("avg_dep_delay")], "delay_rank")


def late_rate(flights: DataFrame, key: str, threshold: int) -> DataFrame:
    """Per key over rows with a known arrival delay: rows, rows at least
    ``threshold`` minutes late and their share."""
    agg = with_arrival_delay(flights).groupBy(key).agg(
        F.count("*").alias("n_flights"),
        count_where(F.col("arr_delay") >= threshold).alias("n_delayed"))
    return agg.withColumn("delay_rate", ratio(F.col("n_delayed"), F.col("n_flights")))


def delay_by_hour(flights: DataFrame) -> DataFrame:
    """Arrival delay by scheduled departure hour (2400 is hour 0)."""
    agg = with_arrival_delay(flights).groupBy(dep_hour().alias("dep_hour")).agg(
        F.sum("arr_delay").cast("bigint").alias("total_arr_delay"),
        F.count("*").alias("n_flights"))
    return agg.select("dep_hour", "total_arr_delay",
                      ratio(F.col("total_arr_delay"), F.col("n_flights")).alias("avg_arr_delay"),
                      "n_flights")


def best_time_to_fly(flights: DataFrame) -> DataFrame:
    """Hours, weekdays, days of month and months ranked by mean arrival
    delay within their unit. Each flight is counted once in every unit inside
    its task, which so ships one sum for each of at most 74 periods."""
    periods = {"hour": dep_hour(), "day_of_week": F.col("day_of_week"), "day_of_month": F.col("day_of_month"), "month": F.col("month")}
    units = F.array(*[F.struct(F.lit(unit).alias("unit"), period.alias("period")) for unit, period in periods.items()])
    per = (with_arrival_delay(flights).select(F.inline(units), "arr_delay").groupBy("unit", "period")
           .agg((F.sum("arr_delay") / F.count("*")).alias("avg_arr_delay"), F.count("*").alias("n_flights")))
    return competition_rank(per, ["unit"], [F.asc("avg_arr_delay")], "delay_rank")


def airport_delay_causes(flights: DataFrame, k: int = 25) -> DataFrame:
    """Delay minutes by cause at the ``k`` destinations with the largest
    summed arrival delay. Cause sums and the ranking total come from the
    same per-destination aggregate, so the flights are scanned once."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"_m_{cause}") for cause, c in DELAY_CAUSES]
    per = (flights.groupBy("dest")
           .agg(F.sum("arr_delay").cast("bigint").alias("total_arr_delay"),
                F.count("arr_delay").alias("_n"), *sums)
           .where(F.col("_n") > 0))
    top = per.orderBy(F.desc("total_arr_delay"), F.asc("dest")).limit(k)
    return _causes_long(top, ["dest"])


def travel_recommendations(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """One pick per aspect: the group with the lowest mean arrival delay
    (or, for ``carrier_cancellation``, the lowest cancelled share) among
    groups with at least ``min_flights`` rows; ties go to the smaller text."""

    def aspect(name: str, choice: Column, value: Column) -> Column:
        return F.struct(F.lit(name).alias("aspect"), choice.cast("string").alias("choice"), value.cast("int").alias("value"))

    choices = {"carrier": F.col("carrier"), "airport": F.col("dest"), "hour": dep_hour(), "day_of_week": F.col("day_of_week"), "month": F.col("month")}
    aspects = [aspect(name, choice, F.col("arr_delay")) for name, choice in choices.items()]
    aspects.append(aspect("carrier_cancellation", F.col("carrier"), is_cancelled()))
    eligible = (flights.select(F.inline(F.array(*aspects))).groupBy("aspect", "choice")
                .agg(ratio(F.sum("value"), F.count("value")).alias("score"), F.count("value").alias("n"))
                .where((F.col("n") > 0) & (F.col("n") >= min_flights)))
    best = eligible.groupBy("aspect").agg(F.min(F.struct("score", "choice")).alias("b"))
    return best.select("aspect", F.col("b.choice").alias("choice"), F.col("b.score").alias("score"))


def yearly_carrier_trend(flights: DataFrame) -> DataFrame:
    """Per carrier and year: arrivals, mean delay, on-time share and the
    change from the carrier's previous calendar year (no gap skipping)."""
    per = with_arrival_delay(flights).groupBy("carrier", "year").agg(
        F.count("*").alias("n_flights"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        ratio(count_where(F.col("arr_delay") < LATE_MINUTES), F.count("*")).alias("on_time_share"))
    w = Window.partitionBy("carrier").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("avg_arr_delay").over(w))
    return (per.withColumn("prev_avg_arr_delay", prev)
            .withColumn("change", F.col("avg_arr_delay") - F.col("prev_avg_arr_delay")))


def monthly_delay_series(flights: DataFrame) -> DataFrame:
    """Per year and month: rows, arrivals, total and mean arrival delay and
    cancellations."""
    agg = flights.groupBy("year", "month").agg(
        F.count("*").alias("n_rows"),
        F.count("arr_delay").alias("n_arrived"),
        F.sum("arr_delay").cast("bigint").alias("total_arr_delay"),
        count_where(is_cancelled()).alias("n_cancelled"))
    return agg.select("year", "month", "n_rows", "n_arrived", "total_arr_delay",
                      ratio(F.col("total_arr_delay"), F.col("n_arrived")).alias("avg_arr_delay"),
                      "n_cancelled")


def route_delay_summary(flights: DataFrame) -> DataFrame:
    """Per origin-destination pair: rows, arrivals, mean arrival delay, late
    share of arrivals and cancelled share of all rows."""
    agg = flights.groupBy("origin", "dest").agg(
        F.count("*").alias("n_rows"),
        F.count("arr_delay").alias("n_arrived"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        count_where(F.col("arr_delay") >= LATE_MINUTES).alias("_late"),
        count_where(is_cancelled()).alias("_cancelled"))
    return agg.select("origin", "dest", "n_rows", "n_arrived", "avg_arr_delay",
                      ratio(F.col("_late"), F.col("n_arrived")).alias("delay_rate"),
                      ratio(F.col("_cancelled"), F.col("n_rows")).alias("cancel_rate"))


def origin_departure_delay(flights: DataFrame) -> DataFrame:
    """Per departure airport with a known departure delay: departures, mean
    departure delay, late share and mean taxi-out time."""
    agg = flights.groupBy("origin").agg(
        F.count("dep_delay").alias("n_departed"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        count_where(F.col("dep_delay") >= LATE_MINUTES).alias("_late"),
        F.avg("taxi_out").alias("avg_taxi_out"))
    return (agg.where(F.col("n_departed") > 0)
            .select("origin", "n_departed", "avg_dep_delay",
                    ratio(F.col("_late"), F.col("n_departed")).alias("late_share"), "avg_taxi_out"))


def top_destinations_by_year(flights: DataFrame, k: int = 25) -> DataFrame:
    """Per year, the ``k`` destinations with the largest summed arrival delay."""
    totals = total_arrival_delay(flights, "year", "dest")
    ranked = top_k_per_group(totals, ["year"], [F.desc("total_arr_delay"), F.asc("dest")], k,
                             "delay_rank")
    return ranked.select("year", "delay_rank", "dest", "total_arr_delay")


def carrier_rank_by_year(flights: DataFrame) -> DataFrame:
    """Per year, carriers ranked by mean arrival delay, lowest first."""
    per = with_arrival_delay(flights).groupBy("year", "carrier").agg(
        F.count("*").alias("n_flights"), F.avg("arr_delay").alias("avg_arr_delay"))
    return competition_rank(per, ["year"], [F.asc("avg_arr_delay")], "delay_rank")


def delay_cause_share_by_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier, recorded delay minutes by cause and each cause's share,
    over rows where all five cause columns are present."""
    full = flights
    for _, c in DELAY_CAUSES:
        full = full.where(F.col(c).isNotNull())
    per = full.groupBy("carrier").agg(
        *[F.sum(c).cast("bigint").alias(f"_m_{cause}") for cause, c in DELAY_CAUSES])
    long = _causes_long(per, ["carrier"])
    total = F.sum("minutes").over(Window.partitionBy("carrier"))
    return long.withColumn("share", F.when(total != 0, F.col("minutes") / total))


def worst_travel_days(flights: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` calendar dates with the largest total arrival delay."""
    per = with_arrival_delay(flights).groupBy(flight_date().alias("flight_date")).agg(
        F.sum("arr_delay").cast("bigint").alias("total_arr_delay"), F.count("*").alias("n_flights"))
    top = top_k(per, [F.desc("total_arr_delay"), F.asc("flight_date")], k, "day_rank")
    return top.select("day_rank", "flight_date", "total_arr_delay", "n_flights")


def diversion_summary(flights: DataFrame) -> DataFrame:
    """Per destination: rows, diverted rows and their share."""
    agg = flights.groupBy("dest").agg(F.count("*").alias("n_rows"),
                                      count_where(F.col("diverted") == 1).alias("n_diverted"))
    return agg.withColumn("diversion_rate", ratio(F.col("n_diverted"), F.col("n_rows")))


def delay_distribution_bins(flights: DataFrame, width: int = 15) -> DataFrame:
    """Histogram of arrival delay per carrier in ``width``-minute bins."""
    bin_start = (F.floor(F.col("arr_delay") / width) * width).cast("int")
    return (with_arrival_delay(flights).groupBy("carrier", bin_start.alias("bin_start"))
            .agg(F.count("*").alias("n_flights")))


def on_time_share_by_carrier_month(flights: DataFrame) -> DataFrame:
    """Per year and month, each carrier's on-time share, ranked highest first."""
    per = with_arrival_delay(flights).groupBy("year", "month", "carrier").agg(
        F.count("*").alias("n_arrived"),
        ratio(count_where(F.col("arr_delay") < LATE_MINUTES), F.count("*")).alias("on_time_share"))
    return competition_rank(per, ["year", "month"], [F.desc("on_time_share")], "share_rank")


def rolling_airport_delay(flights: DataFrame, days: int = 30) -> DataFrame:
    """Per destination and day: the day's mean arrival delay and a trailing
    ``days``-day mean. Rows are first reduced to one per destination-day,
    so the window only ever holds a calendar's worth of rows per airport."""
    daily = with_arrival_delay(flights).groupBy("dest", flight_date().alias("flight_date")).agg(
        F.count("*").alias("n_day"), F.sum("arr_delay").cast("bigint").alias("_sum"))
    w = (Window.partitionBy("dest").orderBy(F.unix_date("flight_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "dest", "flight_date", "n_day",
        ratio(F.col("_sum"), F.col("n_day")).alias("avg_day"),
        F.sum("n_day").over(w).cast("bigint").alias("n_30d"),
        ratio(F.sum("_sum").over(w), F.sum("n_day").over(w)).alias("avg_30d"))


def schedule_padding_by_route(flights: DataFrame) -> DataFrame:
    """Per route, mean scheduled minus actual elapsed time."""
    rows = flights.where(F.col("actual_elapsed_time").isNotNull()
                         & F.col("crs_elapsed_time").isNotNull())
    return rows.groupBy("origin", "dest").agg(
        F.count("*").alias("n_flights"),
        F.avg(F.col("crs_elapsed_time") - F.col("actual_elapsed_time")).alias("avg_padding"))


def taxi_time_by_airport(flights: DataFrame) -> DataFrame:
    """Per airport, mean taxi-out of departures and taxi-in of arrivals.
    Each row contributes to its origin and its destination in one pass."""
    sides = F.array(
        F.struct(F.col("origin").alias("airport"), F.lit(True).alias("out"), F.col("taxi_out").alias("t")),
        F.struct(F.col("dest").alias("airport"), F.lit(False).alias("out"), F.col("taxi_in").alias("t")))
    rows = flights.select(F.inline(sides)).where(F.col("t").isNotNull())
    out_t = F.when(F.col("out"), F.col("t"))
    in_t = F.when(~F.col("out"), F.col("t"))
    return rows.groupBy("airport").agg(
        F.count(out_t).alias("n_out"), F.avg(out_t).alias("avg_taxi_out"),
        F.count(in_t).alias("n_in"), F.avg(in_t).alias("avg_taxi_in"))


def delay_by_distance_band(flights: DataFrame, width: int = 250) -> DataFrame:
    """Arrival delay and late share per ``width``-mile distance band."""
    rows = with_arrival_delay(flights).where(F.col("distance").isNotNull())
    band = (F.floor(F.col("distance") / width) * width).cast("int")
    agg = rows.groupBy(band.alias("band_start")).agg(
        F.count("*").alias("n_flights"), F.avg("arr_delay").alias("avg_arr_delay"),
        count_where(F.col("arr_delay") >= LATE_MINUTES).alias("_late"))
    return agg.select("band_start", "n_flights", "avg_arr_delay",
                      ratio(F.col("_late"), F.col("n_flights")).alias("delay_rate"))


def route_carrier_share(flights: DataFrame) -> DataFrame:
    """Each carrier's flights on a route and its share of the route's rows."""
    per = flights.groupBy("origin", "dest", "carrier").agg(F.count("*").alias("n_flights"))
    total = F.sum("n_flights").over(Window.partitionBy("origin", "dest"))
    return per.withColumn("share", F.col("n_flights") / total)

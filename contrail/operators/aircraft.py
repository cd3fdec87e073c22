"""Aircraft days: the legs one tail number flies on one date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import flight_date, is_known_tail
from contrail.operators.history import latest_versions

LEG_ORDER = ["crs_dep_time", "carrier", "flight_num", "origin"]


def flown_legs(flights: DataFrame) -> DataFrame:
    """Current versions of flights that flew (cancelled = 0) with a known
    tail number, with their ``flight_date``."""
    current = latest_versions(flights)
    return (current.where((F.col("cancelled") == 0) & is_known_tail("tail_num"))
            .withColumn("flight_date", flight_date()))


def delay_propagation(legs: DataFrame) -> DataFrame:
    """For every leg after an aircraft's first of the day, the previous
    leg's arrival delay beside this leg's departure delay."""
    day = Window.partitionBy("tail_num", "flight_date").orderBy(*LEG_ORDER)
    return (legs.withColumns({"leg_no": F.row_number().over(day), "prev_arr_delay": F.lag("arr_delay").over(day)})
            .where("leg_no >= 2")
            .select("tail_num", "flight_date", "leg_no", "carrier", "flight_num", "origin", "prev_arr_delay", "dep_delay"))


def late_aircraft_causes(legs: DataFrame) -> DataFrame:
    """Charge late-aircraft delay to the leg of the aircraft's day where it
    began, with the minutes and the number of legs that it delayed.

    A leg with late-aircraft minutes got them from the leg before it, if that
    one ended where it starts. So a day falls into runs of legs that hand their
    delay on, and the first leg of a run is the cause: one window over the day
    finds all runs, however long they are."""
    day = Window.partitionBy("tail_num", "flight_date").orderBy(*LEG_ORDER)
    hit = F.coalesce(F.col("late_aircraft_delay") > 0, F.lit(False))
    handed_on = hit & F.coalesce(F.lag("dest").over(day) == F.col("origin"), F.lit(False))
    runs = (legs.withColumns({"leg_no": F.row_number().over(day), "hit": hit, "begins": (~handed_on).cast("int")})
            .withColumn("run", F.sum("begins").over(day)))
    of_cause = ["leg_no", "carrier", "flight_num", "origin", "dest", "carrier_delay", "weather_delay", "nas_delay", "security_delay"]
    return (runs.groupBy("tail_num", "flight_date", "run")
            .agg(F.min(F.struct(*of_cause)).alias("cause"), F.count_if("hit").alias("n_hit"),
                 F.sum(F.when(F.col("hit"), F.col("late_aircraft_delay"))).alias("minutes"))
            .where("n_hit > 0").select("tail_num", "flight_date", "cause.*", "n_hit", "minutes"))


def daily_rotations(legs: DataFrame) -> DataFrame:
    """One row per aircraft day: legs, first origin, last destination and
    accumulated arrival delay. An aggregate, not a window: each map task
    pre-reduces its legs, so a very busy tail number is never gathered."""
    order = F.struct(*[F.col(c) for c in LEG_ORDER])
    return legs.groupBy("tail_num", "flight_date").agg(
        F.count("*").alias("n_legs"),
        F.min_by("origin", order).alias("first_origin"),
        F.max_by("dest", order).alias("last_dest"),
        F.sum("arr_delay").cast("bigint").alias("total_arr_delay"))


def _day_minute(hhmm: str) -> F.Column:
    return (F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100) % 1440


def missed_connections(flights: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per airport and carrier, the planned connections of ``shortest`` to
    ``longest`` minutes between two of its flights, and those that delays cut
    below ``shortest``. Back to where the first flight came from is no
    connection.

    Flights meet by airport, carrier and a time slot as long as the longest
    connection, so only those of about the same hours are compared."""
    leave, land = _day_minute("crs_dep_time"), _day_minute("crs_arr_time")
    day = F.unix_date(flight_date()) * 1440
    current = latest_versions(flights)
    first = current.where("arr_delay IS NOT NULL").select(
        "carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"), F.col("flight_num").alias("first_num"), "arr_delay",
        (day + land + F.when(land < leave, 1440).otherwise(0)).alias("lands"))
    first = first.withColumn("slot", F.explode(F.sequence(F.floor((F.col("lands") + shortest) / longest), F.floor((F.col("lands") + longest) / longest))))
    second = current.where("dep_delay IS NOT NULL").select(
        "carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), F.col("flight_num").alias("second_num"), "dep_delay",
        (day + leave).alias("leaves"), F.floor((day + leave) / longest).alias("slot"))
    gap = F.col("leaves") - F.col("lands")
    pairs = first.join(second, ["airport", "carrier", "slot"]).where(
        gap.between(shortest, longest) & ~F.col("came_from").eqNullSafe(F.col("goes_to")) & (F.col("first_num") != F.col("second_num")))
    return (pairs.groupBy("airport", "carrier")
            .agg(F.count("*").alias("n_connections"), F.count_if(gap + F.col("dep_delay") - F.col("arr_delay") < shortest).alias("n_missed"))
            .withColumn("missed_rate", F.col("n_missed") / F.col("n_connections")))

"""Delay analytics over the loaded flight history.

Each job reads ``flights`` (and ``airports`` where named) from a tables
folder. The ``*_SQL`` constants state each result in portable SQL over
tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import delays as D
from contrail.operators.filters import select_years
from contrail.operators.joins import join_airports
from contrail.operators.sketches import (delay_quantiles, distinct_tails, merge_profiles, monthly_carrier_profiles,
                                         trailing_profiles)
from contrail.session import run_folder
from contrail.sinks.writers import (has_version, materialize, ordered, read_current, report_text, write_lines,
                                    write_table_version)
from contrail.sources.tables import FLIGHT_COLUMNS, airports, flights, read_table


def delay_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed total arrival delay per destination."""
    return D.total_arrival_delay(flights(spark, tables_dir), "dest")


def delay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed total arrival delay per calendar month, years pooled."""
    return D.total_arrival_delay(flights(spark, tables_dir), "month")


def delay_by_day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed total arrival delay per day number 1-31."""
    return D.total_arrival_delay(flights(spark, tables_dir), "day_of_month")


def delay_by_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed total arrival delay per weekday, 1 Monday to 7 Sunday."""
    return D.total_arrival_delay(flights(spark, tables_dir), "day_of_week")


def _total_sql(key: str) -> str:
    return (f"SELECT {key}, CAST(SUM(arr_delay) AS BIGINT) AS total_arr_delay FROM flights "
            f"WHERE arr_delay IS NOT NULL GROUP BY {key}")


DELAY_BY_DESTINATION_SQL = _total_sql("dest")
DELAY_BY_MONTH_SQL = _total_sql("month")
DELAY_BY_DAY_OF_MONTH_SQL = _total_sql("day_of_month")
DELAY_BY_DAY_OF_WEEK_SQL = _total_sql("day_of_week")


def carrier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: delay extremes, mean departure delay, count, exact sum."""
    return D.carrier_summary(flights(spark, tables_dir))


CARRIER_SUMMARY_SQL = """
SELECT carrier, MIN(arr_delay) AS min_arr_delay, MAX(arr_delay) AS max_arr_delay,
       MIN(dep_delay) AS min_dep_delay, MAX(dep_delay) AS max_dep_delay,
       CAST(SUM(dep_delay) AS DOUBLE) / COUNT(*) AS avg_dep_delay,
       COUNT(*) AS n_flights, CAST(SUM(dep_delay) AS BIGINT) AS sum_dep_delay
FROM flights WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL GROUP BY carrier
"""


def top_delayed_airports(spark: SparkSession, tables_dir: str, k: int = 25,
                         out_dir: str | None = None) -> DataFrame:
    """The ``k`` most delayed destinations joined to their airport rows. The
    cut comes before the join, so a destination without an airport row
    shortens the report. The report is stored once, written as
    tab-separated text ordered by code, and returned from the stored copy."""
    out = out_dir or run_folder(spark, "top_delayed_airports")
    top = D.top_destinations(flights(spark, tables_dir), k)
    joined = join_airports(top, airports(spark, tables_dir), "dest", keyed_is_bounded=True)
    report = materialize(joined.select("delay_rank", "iata", "total_arr_delay", "airport", "city",
                                       "state", "country", "lat", "lon"), f"{out}/table")
    write_lines(report_text(ordered(report, ["iata", "delay_rank"], bounded=True)), f"{out}/report")
    return report


TOP_DELAYED_AIRPORTS_SQL = """
WITH t AS (SELECT dest, CAST(SUM(arr_delay) AS BIGINT) AS total_arr_delay
           FROM flights WHERE arr_delay IS NOT NULL GROUP BY dest),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_arr_delay DESC, dest) AS INTEGER) AS delay_rank,
             dest, total_arr_delay FROM t)
SELECT r.delay_rank, a.iata, r.total_arr_delay, a.airport, a.city, a.state, a.country, a.lat, a.lon
FROM r JOIN airports a ON a.iata = r.dest WHERE r.delay_rank <= 25
"""


def destination_delay_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All destinations in one order by summed arrival delay, largest first."""
    return D.ranked_destinations(flights(spark, tables_dir))


DESTINATION_DELAY_RANKING_SQL = """
WITH t AS (SELECT dest, CAST(SUM(arr_delay) AS BIGINT) AS total_arr_delay
           FROM flights WHERE arr_delay IS NOT NULL GROUP BY dest)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_arr_delay DESC, dest) AS INTEGER) AS position,
       dest, total_arr_delay FROM t
"""


def delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay by scheduled departure hour."""
    return D.delay_by_hour(flights(spark, tables_dir))


_HOUR = "CAST(((CAST(floor(crs_dep_time / 100) AS INTEGER) % 24) + 24) % 24 AS INTEGER)"

DELAY_BY_HOUR_SQL = f"""
SELECT {_HOUR} AS dep_hour, CAST(SUM(arr_delay) AS BIGINT) AS total_arr_delay,
       CAST(SUM(arr_delay) AS DOUBLE) / COUNT(*) AS avg_arr_delay, COUNT(*) AS n_flights
FROM flights WHERE arr_delay IS NOT NULL GROUP BY 1
"""


def rank_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers ranked by mean departure delay, lowest first."""
    return D.ranked_carriers(flights(spark, tables_dir))


RANK_CARRIERS_SQL = """
WITH s AS (SELECT carrier, CAST(SUM(dep_delay) AS DOUBLE) / COUNT(*) AS avg_dep_delay,
                  COUNT(*) AS n_flights
           FROM flights WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL GROUP BY carrier)
SELECT carrier, avg_dep_delay, n_flights,
       CAST(RANK() OVER (ORDER BY avg_dep_delay) AS INTEGER) AS delay_rank FROM s
"""


def carrier_delay_rate(spark: SparkSession, tables_dir: str, threshold: int = D.LATE_MINUTES) -> DataFrame:
    """Share of each carrier's arrivals at least ``threshold`` minutes late."""
    return D.late_rate(flights(spark, tables_dir), "carrier", threshold)


def airport_long_wait_rate(spark: SparkSession, tables_dir: str,
                           threshold: int = D.LONG_WAIT_MINUTES) -> DataFrame:
    """Share of each destination's arrivals at least ``threshold`` minutes late."""
    return D.late_rate(flights(spark, tables_dir), "dest", threshold)


def _rate_sql(key: str, threshold: int) -> str:
    return f"""
SELECT {key}, COUNT(*) AS n_flights, COUNT(*) FILTER (WHERE arr_delay >= {threshold}) AS n_delayed,
       COUNT(*) FILTER (WHERE arr_delay >= {threshold}) / COUNT(*) AS delay_rate
FROM flights WHERE arr_delay IS NOT NULL GROUP BY {key}
"""


CARRIER_DELAY_RATE_SQL = _rate_sql("carrier", D.LATE_MINUTES)
AIRPORT_LONG_WAIT_RATE_SQL = _rate_sql("dest", D.LONG_WAIT_MINUTES)


def best_time_to_fly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours, weekdays, days of month and months ranked by mean delay."""
    return D.best_time_to_fly(flights(spark, tables_dir)).select(
        "unit", "period", "avg_arr_delay", "n_flights", "delay_rank")


BEST_TIME_TO_FLY_SQL = f"""
WITH p AS (
  SELECT 'hour' AS unit, {_HOUR} AS period, arr_delay FROM flights WHERE arr_delay IS NOT NULL
  UNION ALL SELECT 'day_of_week', day_of_week, arr_delay FROM flights WHERE arr_delay IS NOT NULL
  UNION ALL SELECT 'day_of_month', day_of_month, arr_delay FROM flights WHERE arr_delay IS NOT NULL
  UNION ALL SELECT 'month', month, arr_delay FROM flights WHERE arr_delay IS NOT NULL),
g AS (SELECT unit, period, AVG(arr_delay) AS avg_arr_delay, COUNT(*) AS n_flights
      FROM p GROUP BY unit, period)
SELECT unit, period, avg_arr_delay, n_flights,
       CAST(RANK() OVER (PARTITION BY unit ORDER BY avg_arr_delay) AS INTEGER) AS delay_rank FROM g
"""


def airport_delay_causes(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """Delay minutes by cause at the ``k`` most delayed destinations."""
    return D.airport_delay_causes(flights(spark, tables_dir), k)


_CAUSES = [("carrier", "carrier_delay"), ("weather", "weather_delay"), ("nas", "nas_delay"),
           ("security", "security_delay"), ("late_aircraft", "late_aircraft_delay")]

AIRPORT_DELAY_CAUSES_SQL = """
WITH t AS (SELECT dest, SUM(arr_delay) AS total FROM flights WHERE arr_delay IS NOT NULL GROUP BY dest),
top AS (SELECT dest FROM t ORDER BY total DESC, dest LIMIT 25)
""" + "\nUNION ALL\n".join(
    f"SELECT f.dest, '{cause}' AS cause, CAST(COALESCE(SUM(f.{c}), 0) AS BIGINT) AS minutes "
    f"FROM flights f JOIN top USING (dest) GROUP BY f.dest" for cause, c in _CAUSES)


def travel_recommendations(spark: SparkSession, tables_dir: str, min_flights: int = 30) -> DataFrame:
    """One recommended choice per travel aspect."""
    return D.travel_recommendations(flights(spark, tables_dir), min_flights)


TRAVEL_RECOMMENDATIONS_SQL = f"""
WITH a AS (
  SELECT 'carrier' AS aspect, carrier AS choice, AVG(arr_delay) AS score, COUNT(*) AS n
    FROM flights WHERE arr_delay IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'airport', dest, AVG(arr_delay), COUNT(*)
    FROM flights WHERE arr_delay IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'hour', CAST({_HOUR} AS VARCHAR), AVG(arr_delay), COUNT(*)
    FROM flights WHERE arr_delay IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'day_of_week', CAST(day_of_week AS VARCHAR), AVG(arr_delay), COUNT(*)
    FROM flights WHERE arr_delay IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'month', CAST(month AS VARCHAR), AVG(arr_delay), COUNT(*)
    FROM flights WHERE arr_delay IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'carrier_cancellation', carrier,
    COUNT(*) FILTER (WHERE cancelled IS DISTINCT FROM 0) / COUNT(*), COUNT(*)
    FROM flights GROUP BY 2),
r AS (SELECT aspect, choice, score,
             ROW_NUMBER() OVER (PARTITION BY aspect ORDER BY score, choice) AS rn
      FROM a WHERE n >= 30)
SELECT aspect, choice, score FROM r WHERE rn = 1
"""


def yearly_carrier_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and year: arrivals, mean delay, on-time share and change."""
    return D.yearly_carrier_trend(flights(spark, tables_dir)).select(
        "carrier", "year", "n_flights", "avg_arr_delay", "on_time_share", "prev_avg_arr_delay",
        "change")


YEARLY_CARRIER_TREND_SQL = """
WITH g AS (SELECT carrier, year, COUNT(*) AS n_flights, AVG(arr_delay) AS avg_arr_delay,
                  COUNT(*) FILTER (WHERE arr_delay < 15) / COUNT(*) AS on_time_share
           FROM flights WHERE arr_delay IS NOT NULL GROUP BY carrier, year)
SELECT g.carrier, g.year, g.n_flights, g.avg_arr_delay, g.on_time_share,
       p.avg_arr_delay AS prev_avg_arr_delay, g.avg_arr_delay - p.avg_arr_delay AS change
FROM g LEFT JOIN g p ON p.carrier = g.carrier AND p.year = g.year - 1
"""


def monthly_delay_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series of rows, arrivals, delay and cancellations."""
    return D.monthly_delay_series(flights(spark, tables_dir))


MONTHLY_DELAY_SERIES_SQL = """
SELECT year, month, COUNT(*) AS n_rows, COUNT(arr_delay) AS n_arrived,
       CAST(SUM(arr_delay) AS BIGINT) AS total_arr_delay,
       CAST(SUM(arr_delay) AS DOUBLE) / NULLIF(COUNT(arr_delay), 0) AS avg_arr_delay,
       COUNT(*) FILTER (WHERE cancelled IS DISTINCT FROM 0) AS n_cancelled
FROM flights GROUP BY year, month
"""


def route_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: rows, arrivals, mean delay, late and cancelled shares."""
    return D.route_delay_summary(flights(spark, tables_dir))


ROUTE_DELAY_SUMMARY_SQL = """
SELECT origin, dest, COUNT(*) AS n_rows, COUNT(arr_delay) AS n_arrived,
       AVG(arr_delay) AS avg_arr_delay,
       COUNT(*) FILTER (WHERE arr_delay >= 15) / NULLIF(COUNT(arr_delay), 0) AS delay_rate,
       COUNT(*) FILTER (WHERE cancelled IS DISTINCT FROM 0) / COUNT(*) AS cancel_rate
FROM flights GROUP BY origin, dest
"""


def origin_departure_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin: departures, mean departure delay, late share, taxi-out."""
    return D.origin_departure_delay(flights(spark, tables_dir))


ORIGIN_DEPARTURE_DELAY_SQL = """
SELECT origin, COUNT(dep_delay) AS n_departed, AVG(dep_delay) AS avg_dep_delay,
       COUNT(*) FILTER (WHERE dep_delay >= 15) / COUNT(dep_delay) AS late_share,
       AVG(taxi_out) AS avg_taxi_out
FROM flights GROUP BY origin HAVING COUNT(dep_delay) > 0
"""


def top_airports_by_year(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """Per year, the ``k`` most delayed destinations, ranked."""
    return D.top_destinations_by_year(flights(spark, tables_dir), k)


TOP_AIRPORTS_BY_YEAR_SQL = """
WITH t AS (SELECT year, dest, CAST(SUM(arr_delay) AS BIGINT) AS total_arr_delay
           FROM flights WHERE arr_delay IS NOT NULL GROUP BY year, dest),
r AS (SELECT year, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY total_arr_delay DESC, dest)
             AS INTEGER) AS delay_rank, dest, total_arr_delay FROM t)
SELECT * FROM r WHERE delay_rank <= 25
"""


def carrier_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, carriers ranked by mean arrival delay."""
    return D.carrier_rank_by_year(flights(spark, tables_dir)).select(
        "year", "carrier", "n_flights", "avg_arr_delay", "delay_rank")


CARRIER_RANK_BY_YEAR_SQL = """
WITH g AS (SELECT year, carrier, COUNT(*) AS n_flights, AVG(arr_delay) AS avg_arr_delay
           FROM flights WHERE arr_delay IS NOT NULL GROUP BY year, carrier)
SELECT year, carrier, n_flights, avg_arr_delay,
       CAST(RANK() OVER (PARTITION BY year ORDER BY avg_arr_delay) AS INTEGER) AS delay_rank FROM g
"""


def delay_cause_share_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier, delay minutes and shares by cause."""
    return D.delay_cause_share_by_carrier(flights(spark, tables_dir))


DELAY_CAUSE_SHARE_BY_CARRIER_SQL = """
WITH f AS (SELECT * FROM flights WHERE carrier_delay IS NOT NULL AND weather_delay IS NOT NULL
           AND nas_delay IS NOT NULL AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL),
m AS (""" + "\nUNION ALL\n".join(
    f"SELECT carrier, '{cause}' AS cause, CAST(SUM({c}) AS BIGINT) AS minutes FROM f GROUP BY carrier"
    for cause, c in _CAUSES) + """)
SELECT carrier, cause, minutes,
       minutes / NULLIF(SUM(minutes) OVER (PARTITION BY carrier), 0) AS share FROM m
"""


def worst_travel_days(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` dates with the largest total arrival delay."""
    return D.worst_travel_days(flights(spark, tables_dir), k)


WORST_TRAVEL_DAYS_SQL = """
WITH d AS (SELECT make_date(year, month, day_of_month) AS flight_date,
                  CAST(SUM(arr_delay) AS BIGINT) AS total_arr_delay, COUNT(*) AS n_flights
           FROM flights WHERE arr_delay IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_arr_delay DESC, flight_date) AS INTEGER) AS day_rank,
             flight_date, total_arr_delay, n_flights FROM d)
SELECT * FROM r WHERE day_rank <= 25
"""


def diversion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination: rows, diversions and diversion share."""
    return D.diversion_summary(flights(spark, tables_dir))


DIVERSION_SUMMARY_SQL = """
SELECT dest, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE diverted = 1) AS n_diverted,
       COUNT(*) FILTER (WHERE diverted = 1) / COUNT(*) AS diversion_rate
FROM flights GROUP BY dest
"""


def delay_distribution_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier histogram of arrival delay in 15-minute bins."""
    return D.delay_distribution_bins(flights(spark, tables_dir))


DELAY_DISTRIBUTION_BINS_SQL = """
SELECT carrier, CAST(floor(arr_delay / 15) * 15 AS INTEGER) AS bin_start, COUNT(*) AS n_flights
FROM flights WHERE arr_delay IS NOT NULL GROUP BY 1, 2
"""


def on_time_share_by_carrier_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly on-time league table of carriers."""
    return D.on_time_share_by_carrier_month(flights(spark, tables_dir))


ON_TIME_SHARE_BY_CARRIER_MONTH_SQL = """
WITH g AS (SELECT year, month, carrier, COUNT(*) AS n_arrived,
                  COUNT(*) FILTER (WHERE arr_delay < 15) / COUNT(*) AS on_time_share
           FROM flights WHERE arr_delay IS NOT NULL GROUP BY year, month, carrier)
SELECT year, month, carrier, n_arrived, on_time_share,
       CAST(RANK() OVER (PARTITION BY year, month ORDER BY on_time_share DESC) AS INTEGER) AS share_rank
FROM g
"""


def rolling_airport_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination-day mean arrival delay and trailing 30-day mean."""
    return D.rolling_airport_delay(flights(spark, tables_dir))


ROLLING_AIRPORT_DELAY_SQL = """
WITH d AS (SELECT dest, make_date(year, month, day_of_month) AS flight_date, COUNT(*) AS n_day,
                  SUM(arr_delay) AS s FROM flights WHERE arr_delay IS NOT NULL GROUP BY 1, 2)
SELECT dest, flight_date, n_day, CAST(s AS DOUBLE) / n_day AS avg_day,
       CAST(SUM(n_day) OVER w AS BIGINT) AS n_30d,
       CAST(SUM(s) OVER w AS DOUBLE) / SUM(n_day) OVER w AS avg_30d
FROM d WINDOW w AS (PARTITION BY dest ORDER BY flight_date
                    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""


def schedule_padding_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, mean scheduled minus actual elapsed minutes."""
    return D.schedule_padding_by_route(flights(spark, tables_dir))


SCHEDULE_PADDING_BY_ROUTE_SQL = """
SELECT origin, dest, COUNT(*) AS n_flights, AVG(crs_elapsed_time - actual_elapsed_time) AS avg_padding
FROM flights WHERE actual_elapsed_time IS NOT NULL AND crs_elapsed_time IS NOT NULL
GROUP BY origin, dest
"""


def taxi_time_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport, mean taxi-out and taxi-in minutes."""
    return D.taxi_time_by_airport(flights(spark, tables_dir))


TAXI_TIME_BY_AIRPORT_SQL = """
WITH o AS (SELECT origin AS airport, COUNT(*) AS n_out, AVG(taxi_out) AS avg_taxi_out
           FROM flights WHERE taxi_out IS NOT NULL GROUP BY 1),
i AS (SELECT dest AS airport, COUNT(*) AS n_in, AVG(taxi_in) AS avg_taxi_in
      FROM flights WHERE taxi_in IS NOT NULL GROUP BY 1)
SELECT COALESCE(o.airport, i.airport) AS airport, COALESCE(o.n_out, 0) AS n_out, o.avg_taxi_out,
       COALESCE(i.n_in, 0) AS n_in, i.avg_taxi_in
FROM o FULL OUTER JOIN i ON o.airport = i.airport
"""


def delay_by_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay and late share per 250-mile distance band."""
    return D.delay_by_distance_band(flights(spark, tables_dir))


DELAY_BY_DISTANCE_BAND_SQL = """
SELECT CAST(floor(distance / 250) * 250 AS INTEGER) AS band_start, COUNT(*) AS n_flights,
       AVG(arr_delay) AS avg_arr_delay, COUNT(*) FILTER (WHERE arr_delay >= 15) / COUNT(*) AS delay_rate
FROM flights WHERE arr_delay IS NOT NULL AND distance IS NOT NULL GROUP BY 1
"""


def study_period_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight rows of the study years 1998-2008, unchanged."""
    return select_years(flights(spark, tables_dir)).select(*FLIGHT_COLUMNS)


STUDY_PERIOD_FLIGHTS_SQL = """
SELECT * FROM flights WHERE year BETWEEN 1998 AND 2008
"""


def merge_carrier_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time carrier summary from archived yearly summaries plus a
    summary of the loaded history, without rescanning archived flights."""
    archived = (read_table(spark, tables_dir, "summary_parts").dropDuplicates()
                .select("carrier", "min_arr_delay", "max_arr_delay", "min_dep_delay",
                        "max_dep_delay", "n_flights",
                        (F.col("avg_dep_delay") * F.col("n_flights")).alias("sum_dep_delay")))
    history = (D.carrier_summary(flights(spark, tables_dir))
               .select("carrier", "min_arr_delay", "max_arr_delay", "min_dep_delay",
                       "max_dep_delay", "n_flights",
                       F.col("sum_dep_delay").cast("double").alias("sum_dep_delay")))
    return D.merge_carrier_summaries(archived.unionByName(history))


MERGE_CARRIER_SUMMARIES_SQL = """
WITH parts AS (
  SELECT carrier, min_arr_delay, max_arr_delay, min_dep_delay, max_dep_delay, n_flights,
         avg_dep_delay * n_flights AS s FROM (SELECT DISTINCT * FROM summary_parts)
  UNION ALL
  SELECT carrier, MIN(arr_delay), MAX(arr_delay), MIN(dep_delay), MAX(dep_delay), COUNT(*),
         CAST(SUM(dep_delay) AS DOUBLE)
  FROM flights WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL GROUP BY carrier)
SELECT carrier, MIN(min_arr_delay) AS min_arr_delay, MAX(max_arr_delay) AS max_arr_delay,
       MIN(min_dep_delay) AS min_dep_delay, MAX(max_dep_delay) AS max_dep_delay,
       SUM(s) / SUM(n_flights) AS avg_dep_delay, CAST(SUM(n_flights) AS BIGINT) AS n_flights
FROM parts GROUP BY carrier
"""


def add_carrier_profiles(new_flights: DataFrame, root: str) -> None:
    """Add newly loaded flights, each once, to the stored monthly carrier
    summaries. Earlier flights are not read: their summaries are merged with
    those of the new ones and stored as a new version."""
    new = monthly_carrier_profiles(new_flights)
    if has_version(new_flights.sparkSession, root):
        new = merge_profiles(read_current(new_flights.sparkSession, root).unionByName(new), "carrier", "year", "month")
    write_table_version(new, root)


def trailing_year_carrier_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay percentiles and aircraft of each carrier over the trailing twelve
    months, answered from stored monthly summaries."""
    root = f"{out_dir or run_folder(spark, 'trailing_year_carrier_profile')}/profiles"
    add_carrier_profiles(flights(spark, tables_dir), root)
    return trailing_profiles(read_current(spark, root))


def approx_delay_quantiles_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per carrier."""
    return delay_quantiles(flights(spark, tables_dir))


def approx_distinct_tails_by_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct aircraft per carrier and year."""
    return distinct_tails(flights(spark, tables_dir))


def yearly_carrier_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and carrier summaries of the loaded history, in the layout
    of archived summaries, so a finished year can be archived and later
    rolled up by :func:`merge_carrier_summaries` without a rescan."""
    s = D.carrier_summary(flights(spark, tables_dir).withColumn(
        "year_carrier", F.struct("year", "carrier")), key="year_carrier")
    return s.select(F.col("year_carrier.year").alias("year"), F.col("year_carrier.carrier").alias("carrier"),
                    "min_arr_delay", "max_arr_delay", "min_dep_delay", "max_dep_delay",
                    "avg_dep_delay", "n_flights")


YEARLY_CARRIER_SUMMARIES_SQL = """
SELECT year, carrier, MIN(arr_delay) AS min_arr_delay, MAX(arr_delay) AS max_arr_delay,
       MIN(dep_delay) AS min_dep_delay, MAX(dep_delay) AS max_dep_delay,
       CAST(SUM(dep_delay) AS DOUBLE) / COUNT(*) AS avg_dep_delay, COUNT(*) AS n_flights
FROM flights WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL GROUP BY year, carrier
"""


def route_carrier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers' shares of the flights on each route."""
    return D.route_carrier_share(flights(spark, tables_dir))


ROUTE_CARRIER_SHARE_SQL = """
WITH g AS (SELECT origin, dest, carrier, COUNT(*) AS n_flights FROM flights GROUP BY 1, 2, 3)
SELECT origin, dest, carrier, n_flights, n_flights / SUM(n_flights) OVER (PARTITION BY origin, dest) AS share
FROM g
"""

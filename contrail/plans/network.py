"""Route network and aircraft-day jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import aircraft as A
from contrail.operators import network as N
from contrail.session import checkpoint_root
from contrail.sources.tables import FLIGHT_KEY, flights


def airport_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports ranked by weighted PageRank over the routes flown."""
    checkpoint_root(spark)
    routes = N.route_counts(flights(spark, tables_dir)).checkpoint()
    ranks = N.pagerank(N.airport_nodes(routes), N.flown_edges(routes))
    return ranks.select(F.col("node").alias("airport"), "rank")


def fewest_stops_between_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest flight legs between every connected ordered pair of airports."""
    return N.fewest_legs(N.flown_edges(N.route_counts(flights(spark, tables_dir))))


def tail_delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous leg's arrival delay beside each later leg's departure delay."""
    return A.delay_propagation(A.flown_legs(flights(spark, tables_dir)))


def aircraft_daily_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aircraft day: legs, first origin, last destination, total delay."""
    return A.daily_rotations(A.flown_legs(flights(spark, tables_dir)))


_KEY = ", ".join(FLIGHT_KEY)
_LEGS = f"""
WITH cur AS (SELECT * FROM flights QUALIFY ROW_NUMBER() OVER (PARTITION BY {_KEY}
             ORDER BY loaded_at DESC, source_file DESC) = 1),
l AS (SELECT tail_num, make_date(year, month, day_of_month) AS flight_date, carrier, flight_num,
             origin, dest, dep_delay, arr_delay, crs_dep_time FROM cur
      WHERE cancelled = 0 AND tail_num IS NOT NULL AND tail_num NOT IN ('0', 'UNKNOW'))
"""

TAIL_DELAY_PROPAGATION_SQL = _LEGS + """,
w AS (SELECT *, ROW_NUMBER() OVER o AS leg_no, LAG(arr_delay) OVER o AS prev_arr_delay FROM l
      WINDOW o AS (PARTITION BY tail_num, flight_date ORDER BY crs_dep_time, carrier, flight_num, origin))
SELECT tail_num, flight_date, CAST(leg_no AS INTEGER) AS leg_no, carrier, flight_num, origin,
       prev_arr_delay, dep_delay FROM w WHERE leg_no >= 2
"""

AIRCRAFT_DAILY_ROTATIONS_SQL = _LEGS + """
SELECT tail_num, flight_date, COUNT(*) AS n_legs,
       FIRST(origin ORDER BY crs_dep_time, carrier, flight_num, origin) AS first_origin,
       LAST(dest ORDER BY crs_dep_time, carrier, flight_num, origin) AS last_dest,
       CAST(SUM(arr_delay) AS BIGINT) AS total_arr_delay
FROM l GROUP BY tail_num, flight_date
"""


def late_aircraft_root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legs where late-aircraft delay began, with what they caused."""
    return A.late_aircraft_causes(A.flown_legs(flights(spark, tables_dir)))


# Each delayed leg is followed back leg by leg.
LATE_AIRCRAFT_ROOT_CAUSES_SQL = f"""
WITH RECURSIVE cur AS (SELECT * FROM flights QUALIFY ROW_NUMBER() OVER (PARTITION BY {_KEY}
             ORDER BY loaded_at DESC, source_file DESC) = 1),
l AS (SELECT *, make_date(year, month, day_of_month) AS flight_date, CAST(ROW_NUMBER() OVER (
             PARTITION BY tail_num, year, month, day_of_month ORDER BY crs_dep_time, carrier, flight_num, origin) AS INTEGER) AS leg_no
      FROM cur WHERE cancelled = 0 AND tail_num IS NOT NULL AND tail_num NOT IN ('0', 'UNKNOW')),
t AS (SELECT tail_num, flight_date, leg_no AS hit_leg, leg_no AS reached, late_aircraft_delay AS minutes FROM l WHERE late_aircraft_delay > 0
      UNION ALL
      SELECT t.tail_num, t.flight_date, t.hit_leg, p.leg_no, t.minutes
      FROM t JOIN l c ON c.tail_num = t.tail_num AND c.flight_date = t.flight_date AND c.leg_no = t.reached
             JOIN l p ON p.tail_num = t.tail_num AND p.flight_date = t.flight_date AND p.leg_no = t.reached - 1 AND p.dest = c.origin
      WHERE c.late_aircraft_delay > 0),
h AS (SELECT tail_num, flight_date, hit_leg, MIN(reached) AS leg_no, ANY_VALUE(minutes) AS minutes FROM t GROUP BY 1, 2, 3),
g AS (SELECT tail_num, flight_date, leg_no, COUNT(*) AS n_hit, CAST(SUM(minutes) AS BIGINT) AS minutes FROM h GROUP BY 1, 2, 3)
SELECT tail_num, flight_date, leg_no, carrier, flight_num, origin, dest, carrier_delay, weather_delay, nas_delay, security_delay, n_hit, minutes
FROM g JOIN l USING (tail_num, flight_date, leg_no)
"""


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of planned connections that delays broke, by airport and carrier."""
    return A.missed_connections(flights(spark, tables_dir))


MISSED_CONNECTIONS_SQL = f"""
WITH cur AS (SELECT * FROM flights QUALIFY ROW_NUMBER() OVER (PARTITION BY {_KEY}
             ORDER BY loaded_at DESC, source_file DESC) = 1),
m AS (SELECT *, (make_date(year, month, day_of_month) - DATE '1970-01-01') * 1440 AS day,
             (crs_dep_time // 100 * 60 + crs_dep_time % 100) % 1440 AS dep,
             (crs_arr_time // 100 * 60 + crs_arr_time % 100) % 1440 AS arr FROM cur),
t AS (SELECT *, day + dep AS leaves, day + arr + CASE WHEN arr < dep THEN 1440 ELSE 0 END AS lands FROM m),
p AS (SELECT a.dest AS airport, a.carrier, b.leaves + b.dep_delay - a.lands - a.arr_delay < 30 AS missed
      FROM t a JOIN t b ON a.carrier = b.carrier AND a.dest = b.origin AND b.leaves BETWEEN a.lands + 30 AND a.lands + 180
      WHERE b.dest IS DISTINCT FROM a.origin AND a.flight_num <> b.flight_num
        AND a.arr_delay IS NOT NULL AND b.dep_delay IS NOT NULL)
SELECT airport, carrier, COUNT(*) AS n_connections, COUNT(*) FILTER (WHERE missed) AS n_missed,
       COUNT(*) FILTER (WHERE missed) / COUNT(*) AS missed_rate FROM p GROUP BY 1, 2
"""

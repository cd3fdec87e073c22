"""Jobs over cancellation-status requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.ranking import top_k
from contrail.operators.requests import flight_records, resolve_requests
from contrail.sources.tables import airports, flights, read_table

RESOLVED_COLUMNS = ["request_id", "requested_at", "carrier", "flight_num", "origin_code", "dest_code", "valid"]


def resolved_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request once (redeliveries are identical), resolved."""
    reqs = read_table(spark, tables_dir, "risk_requests").dropDuplicates(["request_id"])
    return resolve_requests(reqs, airports(spark, tables_dir))


def request_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, normalised requests; invalid ones kept with valid = false."""
    return resolved_requests(spark, tables_dir).select(*RESOLVED_COLUMNS)


_RESOLVED_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM risk_requests),
c AS (SELECT lower(city) AS lc, MIN(iata) AS iata FROM airports WHERE city IS NOT NULL
      GROUP BY 1 HAVING COUNT(DISTINCT iata) = 1),
s AS (SELECT r.request_id, r.requested_at,
             NULLIF(upper(trim(r.carrier)), '') AS carrier,
             CASE WHEN regexp_matches(trim(r.flight_num), '^[0-9]+$')
                  THEN TRY_CAST(trim(r.flight_num) AS INTEGER) END AS flight_num,
             CASE WHEN regexp_matches(trim(r.origin), '^[A-Za-z]{3}$') THEN upper(trim(r.origin))
                  ELSE co.iata END AS origin_code,
             CASE WHEN regexp_matches(trim(r.dest), '^[A-Za-z]{3}$') THEN upper(trim(r.dest))
                  ELSE cd.iata END AS dest_code
      FROM r LEFT JOIN c co ON co.lc = lower(trim(r.origin)) LEFT JOIN c cd ON cd.lc = lower(trim(r.dest))),
v AS (SELECT *, (carrier IS NOT NULL AND flight_num IS NOT NULL AND origin_code IS NOT NULL
                 AND dest_code IS NOT NULL) AS valid FROM s)
"""

REQUEST_RESOLUTION_SQL = _RESOLVED_SQL + "SELECT * FROM v"


def popular_request_routes(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` routes asked about most."""
    routes = (resolved_requests(spark, tables_dir)
              .where(F.col("origin_code").isNotNull() & F.col("dest_code").isNotNull())
              .groupBy("origin_code", "dest_code").agg(F.count("*").alias("n_requests")))
    top = top_k(routes, [F.desc("n_requests"), F.asc("origin_code"), F.asc("dest_code")], k, "route_rank")
    return top.select("route_rank", "origin_code", "dest_code", "n_requests")


POPULAR_REQUEST_ROUTES_SQL = _RESOLVED_SQL + """,
g AS (SELECT origin_code, dest_code, COUNT(*) AS n_requests FROM v
      WHERE origin_code IS NOT NULL AND dest_code IS NOT NULL GROUP BY 1, 2),
t AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_requests DESC, origin_code, dest_code) AS INTEGER)
             AS route_rank, origin_code, dest_code, n_requests FROM g)
SELECT * FROM t WHERE route_rank <= 25
"""


def request_flight_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each requested flight was cancelled and how late it arrived,
    as known when it was asked."""
    return flight_records(resolved_requests(spark, tables_dir), flights(spark, tables_dir))


REQUEST_FLIGHT_RECORD_SQL = _RESOLVED_SQL + """,
k AS (SELECT v.request_id, v.dest_code, make_date(f.year, f.month, f.day_of_month) AS flight_date, f.dest, f.arr_delay,
             f.cancelled IS DISTINCT FROM 0 AS gone
      FROM v JOIN flights f ON v.valid AND f.carrier = v.carrier AND f.flight_num = v.flight_num AND f.origin = v.origin_code
                           AND f.loaded_at <= v.requested_at
      QUALIFY ROW_NUMBER() OVER (PARTITION BY v.request_id, f.year, f.month, f.day_of_month
                                 ORDER BY f.loaded_at DESC, f.source_file DESC) = 1),
g AS (SELECT request_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE gone) AS c, AVG(arr_delay) AS a, MAX(flight_date) AS d,
             arg_max(gone, flight_date) AS l FROM k WHERE dest = dest_code GROUP BY 1)
SELECT v.request_id, COALESCE(n, 0) AS n_flights, COALESCE(c, 0) AS n_cancelled, c / n AS cancel_rate, a AS avg_arr_delay,
       d AS last_flight_date, l AS last_cancelled FROM v LEFT JOIN g USING (request_id)
"""

"""Jobs that maintain and audit the loaded flight history and the airport
table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import history as H
from contrail.session import run_folder
from contrail.sinks.writers import clustered, materialize, read_current, write_table_version
from contrail.sources.airport_lines import parse_airport_lines
from contrail.sources.flight_lines import data_lines, parse_flight_lines
from contrail.sources.tables import AIRPORT_COLUMNS, FLIGHT_COLUMNS, FLIGHT_KEY, airports, flights, read_table

_KEY = ", ".join(FLIGHT_KEY)


def latest_flight_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per flight: exact repeats and superseded
    restatements dropped."""
    return H.latest_versions(flights(spark, tables_dir)).select(*FLIGHT_COLUMNS)


LATEST_FLIGHT_VERSIONS_SQL = f"""
SELECT * FROM flights
QUALIFY ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY loaded_at DESC, source_file DESC) = 1
"""


def flight_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights restated after loading, first and last versions compared."""
    return H.corrections(flights(spark, tables_dir))


FLIGHT_CORRECTIONS_SQL = f"""
WITH v AS (SELECT {_KEY}, COUNT(*) AS n_versions FROM
             (SELECT DISTINCT {', '.join(H.CONTENT_COLUMNS)} FROM flights) GROUP BY {_KEY}),
f AS (SELECT {_KEY}, loaded_at, arr_delay, cancelled FROM flights
      QUALIFY ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY loaded_at ASC, source_file DESC) = 1),
l AS (SELECT {_KEY}, loaded_at, arr_delay, cancelled FROM flights
      QUALIFY ROW_NUMBER() OVER (PARTITION BY {_KEY} ORDER BY loaded_at DESC, source_file DESC) = 1)
SELECT {', '.join('v.' + k for k in FLIGHT_KEY)}, v.n_versions,
       f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at,
       f.arr_delay AS arr_delay_before, l.arr_delay AS arr_delay_after,
       f.cancelled AS cancelled_before, l.cancelled AS cancelled_after
FROM v JOIN f USING ({_KEY}) JOIN l USING ({_KEY}) WHERE v.n_versions >= 2
"""


def load_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight month: rows, late-loaded rows and the longest load lag."""
    return H.load_lag(flights(spark, tables_dir))


LOAD_LAG_REPORT_SQL = """
WITH l AS (SELECT year, month,
                  CAST(floor(epoch_us(loaded_at) / 86400000000.0) AS BIGINT)
                  - CAST(epoch_us(CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS TIMESTAMP)) / 86400000000 AS BIGINT)
                  AS lag_days FROM flights)
SELECT year, month, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE lag_days >= 60) AS n_late,
       MAX(lag_days) AS max_lag_days FROM l GROUP BY year, month
"""


def flight_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations per loaded source file."""
    return H.quality_report(flights(spark, tables_dir))


FLIGHT_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT source_file, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM flights)
           GROUP BY source_file)
SELECT f.source_file, COUNT(*) AS n_rows, COUNT(*) - ANY_VALUE(d.n_distinct) AS n_repeats,
       COUNT(*) FILTER (WHERE cancelled IS NULL) AS n_null_flag,
       COUNT(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arr_delay IS NULL) AS n_missing_arrival,
       COUNT(*) FILTER (WHERE cancelled = 1 AND (cancellation_code IS NULL
                        OR upper(cancellation_code) NOT IN ('A', 'B', 'C', 'D'))) AS n_bad_code,
       COUNT(*) FILTER (WHERE cancelled = 0 AND cancellation_code IS NOT NULL) AS n_stray_code,
       COUNT(*) FILTER (WHERE tail_num IS NULL OR tail_num IN ('0', 'UNKNOW')) AS n_bad_tail
FROM flights f JOIN d USING (source_file) GROUP BY f.source_file
"""


def unknown_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin and destination codes with no airport row, with usage counts."""
    return H.unknown_codes(flights(spark, tables_dir), airports(spark, tables_dir))


UNKNOWN_AIRPORT_CODES_SQL = """
WITH u AS (SELECT origin AS code, 'origin' AS role FROM flights
           UNION ALL SELECT dest, 'dest' FROM flights)
SELECT code, role, COUNT(*) AS n_flights FROM u
WHERE code NOT IN (SELECT iata FROM airports) GROUP BY code, role
"""


def merge_into_partitioned_history(spark: SparkSession, history_dir: str, lines: DataFrame,
                                   staging_dir: str) -> DataFrame:
    """Upsert validated lines into a history table stored partitioned by
    year and month, rewriting only the months the lines touch.

    Year and month are part of the natural key, so an update can only
    replace rows in its own month. The newest version per key is stored
    once in the staging folder; the touched months (a handful per landing)
    are semi-joined to the table on its partition columns, which
    lets Spark prune every other partition from the scan. The merged months
    are staged once (a table cannot be overwritten while it is read), then
    swapped in by one write with dynamic partition overwrite: each touched
    month is replaced as a whole when the job commits and untouched months
    are never read or written. Readers can see some months replaced before
    others; :func:`merge_flight_lines` replaces the whole table at once. Merging the same lines again gives the same
    table. ``staging_dir`` must be a new folder for each merge (on storage
    every executor can reach). Returns the merged rows of the touched
    months."""
    updates = materialize(H.newest_line_versions(parse_flight_lines(lines)), f"{staging_dir}/updates")
    months = updates.select("year", "month").distinct()
    touched = spark.read.parquet(history_dir).join(F.broadcast(months), ["year", "month"], "left_semi")
    merged = H.upsert_by_month(touched.select(*FLIGHT_COLUMNS), updates)
    (merged.write.mode("errorifexists").partitionBy("year", "month")
     .parquet(f"{staging_dir}/merged"))
    staged = spark.read.parquet(f"{staging_dir}/merged").select(*FLIGHT_COLUMNS)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(history_dir))
    return staged


def merge_flight_lines(history: DataFrame, lines: DataFrame, root: str, staging_dir: str) -> DataFrame:
    """Upsert validated lines into the history and commit the result as the
    next version of the table at ``root``, in one write: readers see the old
    table or the new one. ``history`` may be that table's current version.
    Merging the same lines again gives the same table. ``staging_dir``, a
    new folder, takes the parsed lines."""
    updates = materialize(H.newest_line_versions(parse_flight_lines(lines)), staging_dir)
    merged = H.upsert_by_month(history.select(*FLIGHT_COLUMNS), updates)
    write_table_version(merged, root, ["year", "month"])
    return read_current(history.sparkSession, root, merged.schema).select(*FLIGHT_COLUMNS)


def flight_history_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the landed lines into the loaded history, newest landed
    version per natural key winning, and return the merged table."""
    root = out_dir or run_folder(spark, "flight_history_merge")
    return merge_flight_lines(flights(spark, tables_dir), read_table(spark, tables_dir, "flight_lines"),
                              f"{root}/flights", f"{root}/updates")


def airport_release_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the released airport list to the airport table and commit the
    result as a new table version in one write."""
    root = out_dir or run_folder(spark, "airport_release_upsert")
    released = parse_airport_lines(read_table(spark, tables_dir, "airport_lines"))
    write_table_version(H.upsert_airports(airports(spark, tables_dir), released), root)
    return read_current(spark, root).select(*AIRPORT_COLUMNS, "source")


def _merge_sql() -> str:
    from contrail.plans.line_jobs import _sql_checked_lines

    fields = [n for n in FLIGHT_COLUMNS if n not in ("source_file", "loaded_at")]
    keys = " AND ".join(f"n.{k} = f.{k}" for k in FLIGHT_KEY)
    return _sql_checked_lines() + f""",
g AS (SELECT * FROM c WHERE reason IS NULL),
n AS (SELECT * FROM g QUALIFY ROW_NUMBER() OVER (PARTITION BY {_KEY}
      ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1)
SELECT f.* FROM flights f WHERE NOT EXISTS (SELECT 1 FROM n WHERE {keys})
UNION ALL
SELECT {', '.join(fields)}, source_file, landed_at AS loaded_at FROM n
"""


FLIGHT_HISTORY_MERGE_SQL = _merge_sql()


def landing_impact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, how many of its data lines a merge would reject, pass
    over for another line of the same flight, add, change or find unchanged."""
    lines = read_table(spark, tables_dir, "flight_lines")
    seen = lines.select("source_file", F.lit(None).cast("string").alias("outcome")).distinct()
    data = data_lines(lines).select("source_file", F.lit("line").alias("outcome"))
    rows = seen.unionByName(data).unionByName(H.landing_classes(parse_flight_lines(lines), flights(spark, tables_dir)))
    n = {c: F.count_if(F.col("outcome") == c) for c in ("line", "superseded", "new", "changed", "unchanged")}
    counts = rows.groupBy("source_file").agg(*[n[c].alias(f"n_{c}") for c in n])
    rejected = F.col("n_line") - F.col("n_superseded") - F.col("n_new") - F.col("n_changed") - F.col("n_unchanged")
    return counts.select("source_file", F.col("n_line").alias("n_lines"), rejected.alias("n_rejected"),
                         "n_superseded", "n_new", "n_changed", "n_unchanged")


def _impact_sql() -> str:
    from contrail.plans.line_jobs import _sql_checked_lines

    keys = " AND ".join(f"c.{k} = f.{k}" for k in FLIGHT_KEY)
    same = " AND ".join(f"c.{k} IS NOT DISTINCT FROM f.{k}" for k in H.CONTENT_COLUMNS)
    return _sql_checked_lines() + f""",
f AS ({LATEST_FLIGHT_VERSIONS_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY reason IS NULL, {_KEY}
      ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS place FROM c),
o AS (SELECT c.source_file, CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN place > 1 THEN 'superseded'
             WHEN f.year IS NULL THEN 'new' WHEN {same} THEN 'unchanged' ELSE 'changed' END AS outcome
      FROM r AS c LEFT JOIN f ON {keys})
SELECT s.source_file, COUNT(outcome) AS n_lines, COUNT(*) FILTER (WHERE outcome = 'rejected') AS n_rejected,
       COUNT(*) FILTER (WHERE outcome = 'superseded') AS n_superseded, COUNT(*) FILTER (WHERE outcome = 'new') AS n_new,
       COUNT(*) FILTER (WHERE outcome = 'changed') AS n_changed, COUNT(*) FILTER (WHERE outcome = 'unchanged') AS n_unchanged
FROM (SELECT DISTINCT source_file FROM flight_lines) s LEFT JOIN o ON o.source_file IS NOT DISTINCT FROM s.source_file GROUP BY 1
"""


LANDING_IMPACT_REPORT_SQL = _impact_sql()


def store_delay_totals(flights: DataFrame, totals_dir: str) -> None:
    """Write monthly delay totals, one partition a month. Months that
    ``flights`` holds replace the stored ones, others stay as they are."""
    (clustered(H.delay_totals(flights), "year", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(totals_dir))


def refresh_totals(history: DataFrame, lines: DataFrame, totals_dir: str, staging_dir: str) -> None:
    """Renew the stored totals of the months that good lines touch, from those
    months of the history with the lines merged in. ``staging_dir``, a new
    folder, takes the parsed lines. The same lines again change nothing."""
    updates = materialize(H.newest_line_versions(parse_flight_lines(lines)), staging_dir)
    touched = history.join(updates.select("year", "month").distinct(), ["year", "month"], "left_semi")
    store_delay_totals(H.upsert_by_key(touched.select(*FLIGHT_COLUMNS), updates, FLIGHT_KEY), totals_dir)


def refresh_delay_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store monthly totals of the loaded history, then renew those of the
    months that the landed lines touch. Returns all stored totals."""
    root = out_dir or run_folder(spark, "refresh_delay_totals")
    history = flights(spark, tables_dir)
    store_delay_totals(history, f"{root}/totals")
    refresh_totals(history, read_table(spark, tables_dir, "flight_lines"), f"{root}/totals", f"{root}/updates")
    schema = H.delay_totals(history).schema
    return spark.read.schema(schema).parquet(f"{root}/totals").select(*schema.names)


REFRESH_DELAY_TOTALS_SQL = f"""
SELECT year, month, carrier, dest, COUNT(*) AS n_rows, COUNT(arr_delay) AS n_arrived,
       CAST(SUM(arr_delay) AS BIGINT) AS total_arr_delay,
       COUNT(*) FILTER (WHERE cancelled IS DISTINCT FROM 0) AS n_cancelled
FROM ({FLIGHT_HISTORY_MERGE_SQL}) GROUP BY 1, 2, 3, 4
"""

"""Maintenance of the loaded flight history: current versions, restatement
audits, load lag, data quality, upserts.

The history holds exact repeats and restated flights. Each operator here is
an aggregate or a top-1-per-key window on the natural key. Few rows repeat, so
rows are dealt out by key before they are sorted or grouped: a task then holds
its share of the keys, not all rows of a large input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import count_where, is_known_tail
from contrail.sources.tables import AIRPORT_COLUMNS, FLIGHT_COLUMNS, FLIGHT_FIELDS, FLIGHT_KEY

# Columns that carry a flight's content, as opposed to its provenance.
CONTENT_COLUMNS = [n for n, _ in FLIGHT_FIELDS]

# A history row counts as loaded late from this many days after its month.
LATE_LOAD_DAYS = 60

# Rows of a month that one task merges and writes, about.
TASK_ROWS = 1_000_000

_DAY_MICROS = 86_400_000_000


def latest_versions(flights: DataFrame, key: list[str] = FLIGHT_KEY,
                    order: list | None = None) -> DataFrame:
    """One row per natural key: the latest ``loaded_at``, then the greatest
    ``source_file``."""
    order = order or [F.desc("loaded_at"), F.desc("source_file")]
    w = Window.partitionBy(*key).orderBy(*order)
    return (flights.repartition(*key).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def corrections(flights: DataFrame) -> DataFrame:
    """Natural keys whose rows carry more than one distinct content, with
    the first and last loaded versions compared.

    Only keys with several rows can have several versions, so the others go
    first; the row count, the distinct versions and the result all use one
    shuffle by key. Rows collapse to one row per distinct version (nulls
    compare equal in grouping), keeping the version's earliest and latest
    load; the second aggregate counts versions per key and picks the first
    and last by comparing structs led by the load time."""
    first_key = F.struct((-F.unix_micros("loaded_at")).alias("t"), F.col("source_file").alias("f"))
    last_key = F.struct(F.unix_micros("loaded_at").alias("t"), F.col("source_file").alias("f"))
    payload = [F.col("loaded_at"), F.col("arr_delay"), F.col("cancelled")]
    n_rows = F.count("*").over(Window.partitionBy(*FLIGHT_KEY))
    repeated = flights.withColumn("_n", n_rows).where(F.col("_n") > 1)
    versions = repeated.groupBy(*CONTENT_COLUMNS).agg(
        F.max(F.struct(first_key.alias("k"), *payload)).alias("first"),
        F.max(F.struct(last_key.alias("k"), *payload)).alias("last"))
    per_key = versions.groupBy(*FLIGHT_KEY).agg(
        F.count("*").alias("n_versions"),
        F.max("first").alias("first"), F.max("last").alias("last"))
    return per_key.where(F.col("n_versions") >= 2).select(
        *FLIGHT_KEY, "n_versions",
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("last.loaded_at").alias("last_loaded_at"),
        F.col("first.arr_delay").alias("arr_delay_before"),
        F.col("last.arr_delay").alias("arr_delay_after"),
        F.col("first.cancelled").alias("cancelled_before"),
        F.col("last.cancelled").alias("cancelled_after"))


def load_lag(flights: DataFrame, late_days: int = LATE_LOAD_DAYS) -> DataFrame:
    """Per flight month: rows, rows loaded ``late_days`` or more days after
    the month ended, and the longest lag in whole days (UTC)."""
    month_end = F.unix_date(F.add_months(F.make_date("year", "month", F.lit(1)), 1))
    lag = (F.floor(F.unix_micros("loaded_at") / F.lit(_DAY_MICROS)) - month_end).cast("bigint")
    return (flights.select("year", "month", lag.alias("lag_days"))
            .groupBy("year", "month")
            .agg(F.count("*").alias("n_rows"),
                 count_where(F.col("lag_days") >= late_days).alias("n_late"),
                 F.max("lag_days").alias("max_lag_days")))


def quality_report(flights: DataFrame) -> DataFrame:
    """Rule violations per source file. Rows first collapse to distinct
    rows with their multiplicity; every count is then a weighted sum over
    those, so the history is scanned once."""
    distinct = flights.repartition("source_file", *FLIGHT_KEY).groupBy(*FLIGHT_COLUMNS).agg(F.count("*").alias("_n"))
    n = F.col("_n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    code = F.upper(F.col("cancellation_code"))
    return distinct.groupBy("source_file").agg(
        F.sum(n).cast("bigint").alias("n_rows"),
        (F.sum(n) - F.count("*")).cast("bigint").alias("n_repeats"),
        weighted(F.col("cancelled").isNull()).alias("n_null_flag"),
        weighted((F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("arr_delay").isNull())
        .alias("n_missing_arrival"),
        weighted((F.col("cancelled") == 1) & (code.isNull() | ~code.isin("A", "B", "C", "D")))
        .alias("n_bad_code"),
        weighted((F.col("cancelled") == 0) & F.col("cancellation_code").isNotNull()).alias("n_stray_code"),
        weighted(~is_known_tail("tail_num")).alias("n_bad_tail"))


def unknown_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used as origin or destination that have no airport row."""
    roles = F.array(F.struct(F.col("origin").alias("code"), F.lit("origin").alias("role")),
                    F.struct(F.col("dest").alias("code"), F.lit("dest").alias("role")))
    used = flights.select(F.inline(roles)).groupBy("code", "role").agg(F.count("*").alias("n_flights"))
    known = airports.select(F.col("iata").alias("code")).distinct()
    return used.join(known, "code", "left_anti")


def upsert_by_key(history: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """History rows whose key has no update, unchanged, plus the updates.
    Both sides have the same columns; ``updates`` holds one row per key."""
    keys = updates.select(*key).distinct()
    kept = history.join(keys, key, "left_anti").select(*history.columns)
    return kept.unionByName(updates)


def upsert_by_month(history: DataFrame, updates: DataFrame) -> DataFrame:
    """:func:`upsert_by_key` for flights whose updates have no null in their
    key, laid out for a table partitioned by year and month.

    Rows move once: all rows of a key are in one month, and in one part of it
    where the month is large, so the task that finds a key's update also
    writes the month."""
    largest = history.groupBy("year", "month").count().agg(F.max("count")).first()[0] or 0
    within = [k for k in FLIGHT_KEY if k not in ("year", "month")]
    part = F.pmod(F.hash(*within), F.lit(largest // TASK_ROWS + 1))
    rows = (history.withColumn("_new", F.lit(False)).unionByName(updates.withColumn("_new", F.lit(True)))
            .withColumn("_part", part).repartition("year", "month", "_part"))
    updated = F.max("_new").over(Window.partitionBy("year", "month", "_part", *within))
    return rows.withColumn("_updated", updated).where(F.col("_new") == F.col("_updated")).select(*history.columns)


def newest_line_versions(parsed: DataFrame) -> DataFrame:
    """One update per natural key from parsed lines: the latest
    ``landed_at``, then greatest source_file, line_no; ``loaded_at`` becomes
    ``landed_at``."""
    newest = latest_versions(parsed, FLIGHT_KEY,
                             [F.desc("landed_at"), F.desc("source_file"), F.desc("line_no")])
    return newest.withColumn("loaded_at", F.col("landed_at")).select(*FLIGHT_COLUMNS)


def merge_parsed_lines(history: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert parsed flight lines into the history by natural key: the
    newest line version replaces every history row of its key."""
    return upsert_by_key(history.select(*FLIGHT_COLUMNS), newest_line_versions(parsed), FLIGHT_KEY)


def upsert_airports(current: DataFrame, released: DataFrame) -> DataFrame:
    """Apply a parsed airport release: each released code (exact text) takes
    its row with the greatest ``line_no``; codes not released keep their
    rows. ``source`` tells which side a row came from."""
    newest = latest_versions(released, ["iata"], [F.desc("line_no")])
    rel = newest.select(*AIRPORT_COLUMNS, F.lit("release").alias("source"))
    prev = (current.select(*AIRPORT_COLUMNS)
            .join(rel.select("iata").distinct(), "iata", "left_anti")
            .select(*AIRPORT_COLUMNS, F.lit("previous").alias("source")))
    return rel.unionByName(prev)


def landing_classes(parsed: DataFrame, flights: DataFrame) -> DataFrame:
    """(source_file, outcome) for each parsed line: ``superseded`` by another
    line of its flight, or else ``new``, ``changed`` or ``unchanged`` against the
    flight's current version in the history."""
    order = Window.partitionBy(*FLIGHT_KEY).orderBy(F.desc("landed_at"), F.desc("source_file"), F.desc("line_no"))
    lines = parsed.withColumn("_place", F.row_number().over(order)).alias("line")
    current = latest_versions(flights).select(*CONTENT_COLUMNS, F.lit(True).alias("_known")).alias("now")
    same = F.lit(True)
    for c in CONTENT_COLUMNS:
        same = same & F.col(f"line.{c}").eqNullSafe(F.col(f"now.{c}"))
    on = F.lit(True)
    for c in FLIGHT_KEY:
        on = on & (F.col(f"line.{c}") == F.col(f"now.{c}"))
    outcome = (F.when(F.col("_place") > 1, "superseded").when(F.col("_known").isNull(), "new")
               .when(same, "unchanged").otherwise("changed"))
    return lines.join(current, on, "left").select("line.source_file", outcome.alias("outcome"))


def delay_totals(flights: DataFrame) -> DataFrame:
    """Monthly rows, arrivals, arrival delay and cancellations per carrier and
    destination; a null cancelled flag counts as cancelled."""
    return flights.groupBy("year", "month", "carrier", "dest").agg(
        F.count("*").alias("n_rows"), F.count("arr_delay").alias("n_arrived"),
        F.sum("arr_delay").cast("bigint").alias("total_arr_delay"),
        count_where(~F.col("cancelled").eqNullSafe(F.lit(0))).alias("n_cancelled"))

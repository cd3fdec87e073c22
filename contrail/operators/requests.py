"""Cancellation-status requests: normalisation and airport resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import flight_date, ratio


def city_lookup(airports: DataFrame) -> DataFrame:
    """Lower-cased city -> iata, only for cities that name exactly one
    airport code. One row per city, so the lookup is bounded by the
    airport list."""
    return (airports.where(F.col("city").isNotNull())
            .groupBy(F.lower("city").alias("city_lc"))
            .agg(F.count_distinct("iata").alias("_n"), F.min("iata").alias("iata"))
            .where(F.col("_n") == 1).drop("_n"))


def _code_text(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(r"^[A-Za-z]{3}$"), F.upper(t))


def resolve_requests(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Normalise each request: carrier trimmed and upper-cased, flight
    number from digits only, origin and destination as airport codes (three
    letters taken as a code, otherwise a city naming a single airport).
    ``valid`` is true when all four resolved. Works on batch and streaming
    requests alike; the lookup side is the airport list."""
    lookup = city_lookup(airports)
    carrier = F.upper(F.trim("carrier"))
    fn = F.trim("flight_num")
    base = requests.select(
        "*",
        F.when(carrier != "", carrier).alias("_carrier"),
        F.when(fn.rlike(r"^[0-9]+$"), fn.try_cast("int")).alias("_flight_num"),
        _code_text(F.col("origin")).alias("_o_code"), F.lower(F.trim("origin")).alias("_o_lc"),
        _code_text(F.col("dest")).alias("_d_code"), F.lower(F.trim("dest")).alias("_d_lc"))
    o = lookup.select(F.col("city_lc").alias("_o_lc"), F.col("iata").alias("_o_city"))
    d = lookup.select(F.col("city_lc").alias("_d_lc"), F.col("iata").alias("_d_city"))
    joined = base.join(o, "_o_lc", "left").join(d, "_d_lc", "left")
    origin = F.when(F.col("_o_code").isNotNull(), F.col("_o_code")).otherwise(F.col("_o_city"))
    dest = F.when(F.col("_d_code").isNotNull(), F.col("_d_code")).otherwise(F.col("_d_city"))
    keep = [c for c in requests.columns if c not in ("carrier", "flight_num", "origin", "dest")]
    out = joined.select(*keep, F.col("_carrier").alias("carrier"), F.col("_flight_num").alias("flight_num"),
                        origin.alias("origin_code"), dest.alias("dest_code"))
    valid = (F.col("carrier").isNotNull() & F.col("flight_num").isNotNull()
             & F.col("origin_code").isNotNull() & F.col("dest_code").isNotNull())
    return out.withColumn("valid", valid)


# Requests for one flight that are answered in one task, about.
REQUESTS_PER_TASK = 100_000

_FLIGHT = ["carrier", "flight_num", "origin_code"]
_COUNTS = ["n", "n_cancelled", "delay", "n_delays"]


def _contribution(version: str = "") -> list[Column]:
    """What one version of a flight adds to its record."""
    gone, delay = F.col(f"{version}gone"), F.col(f"{version}arr_delay")
    return [F.lit(1), gone.cast("int"), F.coalesce(delay, F.lit(0)), delay.isNotNull().cast("int")]


def _known_versions(flights: DataFrame, asked: DataFrame) -> DataFrame:
    """Every version of the requested flights, with the version before it and
    whether the flight's destination was ever restated (``moved``)."""
    known = flights.select(
        "carrier", "flight_num", F.col("origin").alias("origin_code"), F.col("dest").alias("dest_code"), "year", "month", "day_of_month",
        "loaded_at", "source_file", "arr_delay", (~F.col("cancelled").eqNullSafe(0)).alias("gone")).join(asked, _FLIGHT)
    flight = Window.partitionBy(*_FLIGHT, "year", "month", "day_of_month")
    before = F.lag(F.struct("gone", "arr_delay")).over(flight.orderBy("loaded_at", "source_file"))
    moved = ~F.min("dest_code").over(flight).eqNullSafe(F.max("dest_code").over(flight))
    return known.withColumns({"flight_date": flight_date(), "before": before, "moved": moved})


def _running_records(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Records as of each request, from running totals: a version adds what it
    changes in its flight's record, and a request reads the sum up to its time.
    Rows grow with versions and requests, not with their pairs."""
    changes = [(now - F.when(F.col("before").isNotNull(), then).otherwise(0)).cast("long").alias(name)
               for name, now, then in zip(_COUNTS, _contribution(), _contribution("before."))]
    last = F.struct("flight_date", "loaded_at", "source_file", "gone")
    events = versions.where("NOT moved").select(
        *_FLIGHT, "dest_code", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("loaded_at").alias("at"), *changes, last.alias("last"))
    asked = requests.select("request_id", *_FLIGHT, "dest_code", F.pmod(F.xxhash64("request_id"), "parts").cast("int").alias("part"), F.col("requested_at").alias("at"))
    so_far = (Window.partitionBy(*_FLIGHT, "dest_code", "part").orderBy("at", F.col("request_id").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.unionByName(asked, allowMissingColumns=True)
            .select("request_id", *[F.sum(c).over(so_far).alias(c) for c in _COUNTS], F.max("last").over(so_far).alias("last"))
            .where("request_id IS NOT NULL"))


def _moved_records(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Records from flights whose destination was restated. They are few, so
    each request looks up the version that it knew of each."""
    moved = versions.where("moved").select(*_FLIGHT, "flight_date", F.struct("loaded_at", "source_file", "dest_code", "gone", "arr_delay").alias("version"))
    current = (requests.join(moved, _FLIGHT).where("version.loaded_at <= requested_at")
               .groupBy("request_id", "dest_code", "flight_date").agg(F.max("version").alias("version")).where("version.dest_code = dest_code"))
    last = F.struct("flight_date", "version.loaded_at", "version.source_file", "version.gone")
    return current.select("request_id", *[c.cast("long").alias(name) for name, c in zip(_COUNTS, _contribution("version."))], last.alias("last"))


def flight_records(resolved: DataFrame, flights: DataFrame) -> DataFrame:
    """Per resolved request, the record of its flight as it was known when it
    was asked: only rows loaded by then count, each flight in its latest version
    among them. Requests without flights have counts of 0 and nulls.

    Requests for one flight are split over tasks of about REQUESTS_PER_TASK, each
    with the flight's versions, of which there are at most a few for each day."""
    valid = resolved.where("valid")
    asked = valid.groupBy(*_FLIGHT).agg(F.ceil(F.count("*") / REQUESTS_PER_TASK).cast("int").alias("parts"))
    versions = _known_versions(flights, asked)
    found = _running_records(versions, valid.join(asked, _FLIGHT)).unionByName(_moved_records(versions, valid))
    everyone = resolved.select("request_id").unionByName(found, allowMissingColumns=True)
    total = everyone.groupBy("request_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS], F.max("last").alias("last"))
    return total.select("request_id", F.col("n").alias("n_flights"), "n_cancelled", ratio(F.col("n_cancelled"), F.col("n")).alias("cancel_rate"),
                        ratio(F.col("delay"), F.col("n_delays")).alias("avg_arr_delay"), F.col("last.flight_date").alias("last_flight_date"),
                        F.col("last.gone").alias("last_cancelled"))

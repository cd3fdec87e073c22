"""Stored tables: one Parquet dataset per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a typed flight record, in stored order. The first 29 are the
# fields of an on-time CSV line, by position.
FLIGHT_FIELDS = [
    ("year", "int"), ("month", "int"), ("day_of_month", "int"), ("day_of_week", "int"),
    ("dep_time", "int"), ("crs_dep_time", "int"), ("arr_time", "int"), ("crs_arr_time", "int"),
    ("carrier", "string"), ("flight_num", "int"), ("tail_num", "string"),
    ("actual_elapsed_time", "int"), ("crs_elapsed_time", "int"), ("air_time", "int"),
    ("arr_delay", "int"), ("dep_delay", "int"), ("origin", "string"), ("dest", "string"),
    ("distance", "int"), ("taxi_in", "int"), ("taxi_out", "int"), ("cancelled", "int"),
    ("cancellation_code", "string"), ("diverted", "int"), ("carrier_delay", "int"),
    ("weather_delay", "int"), ("nas_delay", "int"), ("security_delay", "int"),
    ("late_aircraft_delay", "int"),
]
FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS] + ["source_file", "loaded_at"]

# Natural key of a flight record.
FLIGHT_KEY = ["year", "month", "day_of_month", "carrier", "flight_num", "origin"]

AIRPORT_COLUMNS = ["iata", "airport", "city", "state", "country", "lat", "lon"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` datasets."""
    return spark.read.parquet(table_path(tables_dir, name))


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airports")

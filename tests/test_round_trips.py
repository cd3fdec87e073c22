"""Exact round trips through the text formats."""

from pyspark.sql import functions as F

from contrail.sinks.writers import write_report
from contrail.sources.flight_lines import read_flight_csv
from contrail.sources.saved_totals import read_saved_totals
from contrail.sources.tables import FLIGHT_FIELDS
from contrail.operators.delays import total_arrival_delay
from tests.conftest import tables


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_flights_to_csv_and_back(spark, scratch):
    names = [n for n, _ in FLIGHT_FIELDS]
    typed = spark.read.parquet(f"{tables('sf0.01')}/flights.parquet").select(*names)
    line = F.concat_ws(",", *[F.coalesce(F.col(n).cast("string"), F.lit("NA")) for n in names])
    header = spark.createDataFrame([("Year,Month,UniqueCarrier",)], "value string")
    typed.select(line.alias("value")).unionByName(header).write.text(scratch + "/csv")
    back = read_flight_csv(spark, scratch + "/csv").select(*names)
    assert _rows(back) == _rows(typed)


def test_totals_report_and_back(spark, scratch):
    totals = total_arrival_delay(spark.read.parquet(f"{tables('odd')}/flights.parquet"), "dest")
    write_report(totals, scratch + "/totals", "dest", "total_arr_delay", order_by=["dest"])
    back = read_saved_totals(spark, scratch + "/totals")
    assert _rows(back) == _rows(totals.where(F.col("dest").isNotNull()))

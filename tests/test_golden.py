"""Small hand-built inputs with known answers, run through the raw-line
jobs end to end."""

import glob
import os

import pandas as pd
import pytest

from contrail.plans import line_jobs
from contrail.sources.airport_lines import read_airport_csv
from contrail.sources.flight_lines import read_flight_csv
from contrail.sources.saved_totals import read_saved_totals

HEADER = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,"
          "TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,"
          "TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,"
          "LateAircraftDelay")

# Invented flights for the test: a repeated header mid-file, a lower-case
# "na" delay and "b" code, a code on a flight that flew, an NA flag, and a
# destination (ZZZ) with no airport row.
FLIGHT_LINES = [
    HEADER,
    "2008,1,7,1,820,800,1130,1100,AA,1,N1,370,360,340,30,20,BOS,SFO,2704,10,20,0,,0,20,0,10,0,0",
    "2008,1,31,4,755,800,1050,1100,AA,1,N1,355,360,325,-10,-5,BOS,SFO,2704,10,20,0,,0,NA,NA,NA,NA,NA",
    "2008,12,7,7,1340,1300,1945,1900,AA,2,N2,245,240,215,45,40,SFO,ORD,1846,10,20,0,,0,0,40,5,0,0",
    "2008,12,31,3,1810,1800,2120,2100,UA,3,N3,130,120,100,20,10,ORD,BOS,867,10,20,0,,0,0,0,10,0,10",
    "2008,2,1,5,NA,900,1230,1100,UA,4,N4,NA,120,NA,90,NA,BOS,ZZZ,500,10,20,0,,0,NA,NA,NA,NA,NA",
    "2008,2,1,5,600,600,723,730,UA,5,N5,143,150,113,-7,0,ORD,DEN,888,10,20,0,,0,NA,NA,NA,NA,NA",
    "2008,2,1,5,1015,1000,NA,1130,DL,6,N6,NA,150,NA,na,15,BOS,ORD,867,NA,20,0,,1,NA,NA,NA,NA,NA",
    HEADER,
    "2008,1,7,1,NA,700,NA,1000,AA,7,N7,NA,360,NA,NA,NA,BOS,SFO,2704,NA,NA,1,A,0,NA,NA,NA,NA,NA",
    "2008,1,31,4,NA,1800,NA,2100,UA,3,N3,NA,120,NA,NA,NA,ORD,BOS,867,NA,NA,1,b,0,NA,NA,NA,NA,NA",
    "2008,12,7,7,NA,600,NA,730,UA,5,N5,NA,150,NA,NA,NA,ORD,DEN,888,NA,NA,1,C,0,NA,NA,NA,NA,NA",
    "2008,12,7,7,NA,1000,NA,1130,DL,6,N6,NA,150,NA,NA,NA,BOS,ORD,867,NA,NA,1,D,0,NA,NA,NA,NA,NA",
    "2008,12,31,3,NA,1000,NA,1130,DL,6,N6,NA,150,NA,NA,NA,BOS,ORD,867,NA,NA,1,NA,0,NA,NA,NA,NA,NA",
    "2008,2,1,5,1200,1200,1330,1330,UA,8,N8,150,150,120,0,0,ORD,DEN,888,10,20,0,A,0,NA,NA,NA,NA,NA",
    "2008,2,1,5,NA,700,NA,1000,AA,7,N7,NA,360,NA,NA,NA,BOS,SFO,2704,NA,NA,NA,A,0,NA,NA,NA,NA,NA",
]

# Invented airports for the test: no ZZZ, one unused code, a quoted comma.
AIRPORT_LINES = [
    '"iata","airport","city","state","country","lat","long"',
    '"BOS","Harbor Field","Boston","MA","USA",42.25,-71.5',
    '"ORD","Lakeside, Intl","Chicago","IL","USA",41.75,-87.5',
    '"SFO","Bay Field","San Francisco","CA","USA",37.5,-122.25',
    '"DEN","Plains Field","Denver","CO","USA",39.75,-104.5',
    '"QQQ","Unused Strip",NA,NA,"USA",30.5,-90.5',
]


@pytest.fixture()
def small(spark, scratch):
    """A tables folder holding the small flight lines and airports."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    pd.DataFrame({"source_file": "small.csv", "line_no": range(1, len(FLIGHT_LINES) + 1),
                  "landed_at": pd.Timestamp("2009-01-05", tz="UTC"), "line": FLIGHT_LINES}
                 ).to_parquet(f"{folder}/flight_lines.parquet")
    with open(f"{scratch}/airports.csv", "w") as fh:
        fh.write("\n".join(AIRPORT_LINES) + "\n")
    read_airport_csv(spark, f"{scratch}/airports.csv").toPandas().to_parquet(f"{folder}/airports.parquet")
    return folder


def test_airport_report_limits_before_join(spark, small, scratch):
    out = os.path.join(scratch, "report")
    report = line_jobs.airport_delay_report(spark, small, out)
    assert [(r.delay_rank, r.iata, r.total_arr_delay) for r in report.orderBy("delay_rank").collect()] == [
        (2, "ORD", 45), (3, "BOS", 20), (4, "SFO", 20), (5, "DEN", -7)]
    top3 = line_jobs.airport_delay_report(spark, small, out + "3", k=3)
    assert [r.iata for r in top3.orderBy("delay_rank").collect()] == ["ORD", "BOS"]
    totals = {r.code: r.total for r in read_saved_totals(spark, f"{out}/totals").collect()}
    assert totals == {"ZZZ": 90, "ORD": 45, "BOS": 20, "SFO": 20, "DEN": -7}
    lines = [r.value for r in spark.read.text(f"{out}/report").collect()]
    assert lines[0].startswith("BOS\t20\tHarbor Field Boston MA USA")


def test_calendar_totals_and_bucket_files(spark, small, scratch):
    months = line_jobs.monthly_delay_files(spark, small, scratch + "/m")
    assert {(r.month, r.bucket, r.total_arr_delay) for r in months.collect()} == {
        (1, 1, 20), (2, 2, 83), (12, 0, 65)}
    for part, month in ((0, 12), (1, 1), (2, 2)):
        files = glob.glob(f"{scratch}/m/files/part-{part:05d}*")
        text = "".join(open(f).read() for f in files)
        assert text.strip().split("\n") == [f"{month}\t{dict(((1, 20), (2, 83), (12, 65)))[month]}"]
    days = line_jobs.day_of_month_delay_files(spark, small, scratch + "/d")
    assert {(r.day_of_month, r.total_arr_delay) for r in days.collect()} == {(1, 83), (7, 75), (31, 10)}
    week = line_jobs.day_of_week_delay_files(spark, small, scratch + "/w")
    assert {(r.day_of_week, r.total_arr_delay) for r in week.collect()} == {
        (1, 30), (3, 20), (4, -10), (5, 83), (7, 45)}
    assert sum(r.total_arr_delay for r in week.collect()) == 168


def test_carrier_summary_lines(spark, small, scratch):
    rows = line_jobs.carrier_delay_summary(spark, small, scratch + "/c").collect()
    assert {r.carrier for r in rows} == {"AA", "UA"}
    text = sorted(r.value for r in spark.read.text(scratch + "/c/summary").collect())
    assert text == ["AA\t-10 45 -5 40 18.333333333333332 3", "UA\t-7 20 0 10 3.3333333333333335 3"]


def test_reason_bins(spark, small, scratch):
    binned = line_jobs.cancellation_reason_bins(spark, small, scratch + "/b")
    counts = {r["reason"]: r["count"] for r in binned.groupBy("reason").count().collect()}
    assert counts == {"Carrier": 2, "Weather": 1, "NAS": 1, "Security": 1}
    folders = sorted(os.path.basename(p) for p in glob.glob(scratch + "/b/bins/bin=*"))
    assert folders == ["bin=Carrier-cancellation", "bin=NAS-cancellation", "bin=Security-cancellation",
                       "bin=Weather-cancellation"]
    written = {r.value for r in spark.read.text(scratch + "/b/bins").collect()}
    assert written <= set(FLIGHT_LINES)


def test_csv_reader_drops_headers(spark, scratch):
    path = os.path.join(scratch, "flights.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(FLIGHT_LINES) + "\n")
    df = read_flight_csv(spark, path)
    assert df.count() == 14
    assert df.where("arr_delay IS NULL AND carrier = 'DL' AND flight_num = 6 AND month = 2").count() == 1

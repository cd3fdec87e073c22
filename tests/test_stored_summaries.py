"""Results kept in storage and renewed bit by bit: monthly carrier summaries,
files landed again in a corrected version, and records as of a moment."""

import datetime as dt
from pathlib import Path

from contrail.operators.requests import flight_records
from contrail.operators.sketches import trailing_profiles
from contrail.plans import analytics, line_jobs
from contrail.sinks.writers import read_current
from tests.conftest import tables


def _check_profiles(flights, got):
    """Every span against all its flights, within the error allowed."""
    spans = {}
    for f in flights:
        for m in range(12):
            spans.setdefault((f.carrier, f.year * 12 + f.month - 1 + m), []).append(f)
    present = {(f.carrier, f.year * 12 + f.month - 1) for f in flights}
    assert {(r.carrier, r.year * 12 + r.month - 1) for r in got} == present and len(got) == len(present)
    for r in got:
        rows = spans[r.carrier, r.year * 12 + r.month - 1]
        delays = [f.arr_delay for f in rows if f.arr_delay is not None]
        tails = {f.tail_num for f in rows} - {None, "0", "UNKNOW"}
        assert r.n_arrived == len(delays)
        assert r.n_tails == len(tails) if len(tails) < 100 else abs(r.n_tails - len(tails)) <= 0.05 * len(tails)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value is None if not delays else value in delays
            if delays:
                assert sum(d < value for d in delays) <= (q + 0.01) * len(delays)
                assert sum(d <= value for d in delays) >= (q - 0.01) * len(delays)


def test_trailing_year_profiles_grow_with_new_flights(spark, scratch):
    flights = spark.read.parquet(f"{tables('sf0.001')}/flights.parquet")
    rows = flights.select("carrier", "year", "month", "arr_delay", "tail_num").collect()
    _check_profiles(rows, analytics.trailing_year_carrier_profile(spark, tables("sf0.001"), scratch + "/once").collect())
    for part in ("<", ">="):
        analytics.add_carrier_profiles(flights.where(f"loaded_at {part} '2004-05-01'"), scratch + "/parts")
    _check_profiles(rows, trailing_profiles(read_current(spark, scratch + "/parts")).collect())


def _line(month, day, flight, delay="5"):
    return ",".join(map(str, ["2007", month, day, 1, 800, 800, 900, 900, "XX", flight, "N1", *[60] * 3, delay, 0, "AAA", "BBB", 100, 1, 1, 0, "", 0, *["NA"] * 5]))


def test_a_corrected_file_leaves_nothing_of_its_first_version(spark, scratch):
    """Made-up lines. The file "a: 1.csv" moves a flight to another month and
    loses its rejected line; all lines of "b.csv" are withdrawn."""
    landed = dt.datetime(2007, 3, 1)
    schema = "source_file string, line_no long, landed_at timestamp, line string"
    first = [("a: 1.csv", 1, landed, _line(2, 1, 1)), ("a: 1.csv", 2, landed, _line(3, 1, 2)), ("a: 1.csv", 3, landed, _line(2, 1, 3, "abc")),
             ("b.csv", 1, landed, _line(4, 1, 4)), ("b.csv", 2, landed, "cut,short"), ("c.csv", 1, landed, _line(3, 1, 5)), ("c.csv", 2, landed, "junk")]
    second = [("a: 1.csv", 1, landed, _line(2, 1, 1)), ("a: 1.csv", 2, landed, _line(2, 1, 2))]
    files = spark.createDataFrame([("a: 1.csv",), ("b.csv",)], "source_file string")
    out = f"{scratch}/flights", f"{scratch}/quarantine"
    line_jobs.ingest_flight_lines(spark.createDataFrame(first, schema), *out)
    for _ in range(2):  # landing it once more changes nothing
        line_jobs.ingest_flight_lines(spark.createDataFrame(second, schema), *out, files)
        stored = spark.read.parquet(out[0]).select("source_file", "line_no", "month", "flight_num").collect()
        assert sorted(map(tuple, stored)) == [("a: 1.csv", 1, 2, 1), ("a: 1.csv", 2, 2, 2), ("c.csv", 1, 3, 5)]
        assert [(r.source_file, r.line) for r in spark.read.parquet(out[1]).collect()] == [("c.csv", "junk")]


def test_many_landed_files_share_one_folder_for_each_month_and_reason(spark, scratch):
    """Made-up lines; each file has a good line and a rejected one."""
    schema = "source_file string, line_no long, landed_at timestamp, line string"
    lines = [row for i in range(20) for row in ((f"{i}.csv", 1, dt.datetime(2007, 3, 1), _line(2, 1, i + 1)), (f"{i}.csv", 2, dt.datetime(2007, 3, 1), "junk"))]
    for landed in (lines[:30], lines[20:]):  # five files land twice
        line_jobs.ingest_flight_lines(spark.createDataFrame(landed, schema), f"{scratch}/flights", f"{scratch}/quarantine")
    folders = {str(path.parent.relative_to(scratch)) for path in Path(scratch).rglob("part-*.parquet")}
    assert folders == {"flights/year=2007/month=2", "quarantine/reason=field_count"}
    assert spark.read.parquet(f"{scratch}/flights").count() == spark.read.parquet(f"{scratch}/quarantine").count() == 20


def test_flight_records_know_only_what_was_loaded(spark):
    """Made-up flights of one number: the second is restated as cancelled, the
    third first with another destination and then back."""
    t = lambda day: dt.datetime(2008, 1, day)
    flight = lambda day, loaded, dest="BBB", cancelled=0, delay=10, file="f": ("XX", 7, "AAA", dest, 2007, 12, day, cancelled, delay, file, t(loaded))
    flights = spark.createDataFrame(
        [flight(1, 1), flight(1, 1), flight(2, 1, delay=30), flight(2, 5, cancelled=1, delay=None), flight(3, 2), flight(3, 6, "CCC", None, None), flight(3, 8, delay=2, file="g")],
        "carrier string, flight_num int, origin string, dest string, year int, month int, day_of_month int, cancelled int, arr_delay int, source_file string, loaded_at timestamp")
    asked = [(1, t(1), "BBB"), (2, t(4), "BBB"), (3, t(5), "BBB"), (4, t(7), "BBB"), (5, t(7), "CCC"), (6, t(9), "BBB"), (7, t(9), "CCC"), (8, dt.datetime(2007, 1, 1), "BBB"), (9, t(9), None)]
    resolved = spark.createDataFrame([(i, at, "XX", 7, "AAA", dest, dest is not None) for i, at, dest in asked],
                                     "request_id long, requested_at timestamp, carrier string, flight_num int, origin_code string, dest_code string, valid boolean")
    got = {r.request_id: (r.n_flights, r.n_cancelled, r.avg_arr_delay, r.last_flight_date and r.last_flight_date.day, r.last_cancelled) for r in flight_records(resolved, flights).collect()}
    none = (0, 0, None, None, None)
    assert got == {1: (2, 0, 20.0, 2, False), 2: (3, 0, 50 / 3, 3, False), 3: (3, 1, 10.0, 3, False), 4: (2, 1, 10.0, 2, True), 5: (1, 1, None, 3, True),
                   6: (3, 1, 6.0, 3, False), 7: none, 8: none, 9: none}

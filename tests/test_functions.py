"""Column expressions and parsers on small rows built here, odd ones
included."""

import pytest
from pyspark.sql import functions as F

from contrail.functions.columns import dep_hour, is_cancelled, parse_int, reason_of
from contrail.operators import delays as D
from contrail.sources.airport_lines import parse_airport_lines
from contrail.sources.flight_lines import reject_flight_lines
from contrail.sources.saved_totals import parse_saved_totals
from tests.conftest import tables


def test_parse_int(spark):
    cases = [("5", 5), ("+5", 5), ("-0", 0), ("007", 7), (" 12 ", 12), ("-3\r", -3), ("5.0", None),
             ("abc", None), ("NA", None), ("na", None), ("", None), (None, None), ("1 2", None),
             ("99999999999", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_int("t")).collect()]
    assert got == [v for _, v in cases]


def test_cancellation_flag_and_reason(spark):
    rows = [(0, "A"), (1, "a"), (None, "B"), (1, "E"), (1, None), (1, " C"), (2, "d")]
    df = spark.createDataFrame(rows, "cancelled int, code string")
    got = df.select(is_cancelled("cancelled"), reason_of("code"), reason_of("code", "Unknown")).collect()
    assert [tuple(r) for r in got] == [
        (False, "Carrier", "Carrier"), (True, "Carrier", "Carrier"), (True, "Weather", "Weather"),
        (True, None, "Unknown"), (True, None, "Unknown"), (True, None, "Unknown"),
        (True, "Security", "Security")]


def test_flight_date_null_for_impossible_days(spark):
    from contrail.functions.columns import flight_date

    df = spark.createDataFrame([(2008, 2, 29), (2007, 2, 29), (2008, 13, 1), (2008, 4, 31), (2008, 12, 31),
                                (2008, 1, 0), (None, 1, 1)], "y int, m int, d int")
    got = [r[0] for r in df.select(flight_date("y", "m", "d")).collect()]
    import datetime as dt
    assert got == [dt.date(2008, 2, 29), None, None, None, dt.date(2008, 12, 31), None, None]


def test_dep_hour_wraps_midnight(spark):
    df = spark.createDataFrame([(0,), (59,), (100,), (2359,), (2400,)], "t int")
    assert [r[0] for r in df.select(dep_hour("t")).collect()] == [0, 0, 1, 23, 0]


def test_airport_csv_lines(spark):
    # Invented airport lines for the test.
    lines = [(1, '"iata","airport","city","state","country","lat","long"'),
             (2, '"AAA","Say ""Hi"" Field","Town, North","ST","USA",1.5,-2.5'),
             (3, ''),
             (4, '"BBB","Short","Town","ST","USA",1.0'),
             (5, '"CCC","NA",NA,"ST","USA",NA,abc'),
             (6, '"DDD","Bad "quote","Town","ST","USA",1,2'),
             (7, '"EEE","Trail","Town","ST","USA","3.5",4\r')]
    df = parse_airport_lines(spark.createDataFrame(lines, "line_no long, line string"))
    got = {r.line_no: tuple(r)[1:] for r in df.collect()}
    assert got == {2: ("AAA", 'Say "Hi" Field', "Town, North", "ST", "USA", 1.5, -2.5),
                   5: ("CCC", "NA", None, "ST", "USA", None, None),
                   7: ("EEE", "Trail", "Town", "ST", "USA", 3.5, 4.0)}


def test_saved_totals(spark):
    # Invented saved report lines for the test.
    lines = [("f", "AAA\t10"), ("f", '"BBB"\t  -20 '), ("f", "CCC\tn/a"), ("f", "DDD\t12.5"),
             ("f", "EEE\t"), ("f", ""), ("f", "FFF 30"), ("g", "AAA\t3000000000")]
    df = parse_saved_totals(spark.createDataFrame(lines, "source_file string, line string"))
    assert sorted((r.source_file, r.code, r.total) for r in df.collect()) == [
        ("f", "AAA", 10), ("f", "BBB", -20), ("g", "AAA", 3000000000)]


def test_reject_reasons(spark):
    ok = "2008,1,7,1,820,800,1130,1100,AA,1,N1,370,360,340,30,20,BOS,SFO,2704,10,20,0,,0,20,0,10,0,0"
    f = ok.split(",")

    def with_field(i, v):
        g = list(f)
        g[i] = v
        return ",".join(g)
    # Invented lines for the test, each broken in one way.
    lines = [(1, ok), (2, ",".join(f[:10])), (3, with_field(8, "NA")), (4, with_field(0, "20x8")),
             (5, with_field(14, "5.0")), (6, with_field(14, " 5\r")), (7, "   "), (8, ok + "\r"),
             (9, with_field(16, ""))]
    df = reject_flight_lines(spark.createDataFrame(
        [("s", n, line) for n, line in lines], "source_file string, line_no long, line string"))
    assert {r.line_no: r.reason for r in df.collect()} == {
        2: "field_count", 3: "missing_key", 4: "missing_key", 5: "bad_number", 9: "missing_key"}


@pytest.mark.parametrize("seed", [1, 2])
def test_summaries_of_any_split_merge_to_the_whole(spark, seed):
    f = spark.read.parquet(f"{tables('odd')}/flights.parquet")
    parts = f.randomSplit([0.3, 0.5, 0.2], seed)
    partial = None
    for p in parts:
        s = D.carrier_summary(p).select("carrier", "min_arr_delay", "max_arr_delay", "min_dep_delay",
                                        "max_dep_delay", "n_flights",
                                        F.col("sum_dep_delay").cast("double").alias("sum_dep_delay"))
        partial = s if partial is None else partial.unionByName(s)
    merged = {r.carrier: tuple(r) for r in D.merge_carrier_summaries(partial).collect()}
    whole = {r.carrier: tuple(r)[:7] for r in D.carrier_summary(f).select(
        "carrier", "min_arr_delay", "max_arr_delay", "min_dep_delay", "max_dep_delay",
        "avg_dep_delay", "n_flights").collect()}
    assert merged.keys() == whole.keys()
    for k in whole:
        assert merged[k][:5] == whole[k][:5] and merged[k][6] == whole[k][6]
        assert merged[k][5] == pytest.approx(whole[k][5], rel=1e-12)


def test_calendar_totals_share_one_grand_total(spark):
    f = spark.read.parquet(f"{tables('odd')}/flights.parquet")
    totals = [D.total_arrival_delay(f, k).agg(F.sum("total_arr_delay")).first()[0]
              for k in ("dest", "month", "day_of_month", "day_of_week")]
    assert len(set(totals)) == 1

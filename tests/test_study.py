"""The study over small made-up text files, with every saved output."""

import glob
import os

from contrail.plans.study import run_study
from contrail.sources.airport_lines import parse_airport_lines


def _line(month, day, weekday, carrier, arr, dep, dest, cancelled="0", code=""):
    fields = ["2007", month, day, weekday, *["NA"] * 4, carrier, "12", *["NA"] * 4, arr, dep, "AAA", dest, "100", "1", "1", cancelled, code, "0", *["NA"] * 5]
    return ",".join(map(str, fields))


def _read(folder):
    return [line for path in sorted(glob.glob(f"{folder}/part-*")) for line in open(path, encoding="utf-8").read().splitlines()]


def test_every_output_of_the_study(spark, scratch):
    os.makedirs(f"{scratch}/flights/source_file=a.csv")
    header = "Year,Month,...,UniqueCarrier,..."
    broken = _line(1, 1, 1, "XX", 500, 1, "BBB").split(",", 20)
    lines = [header, _line("01", 2, 3, "XX", 10, 4, "BBB"), _line(1, 2, 3, "XX", " 30 ", -2, "BBB"), _line(12, 31, 7, "YY", -5, 0, 'C"C'),
             _line(2, 3, 4, "YY", 7, "NA", "DDD"), _line(2, 3, 4, "YY", "NA", "NA", "DDD", 1, "b"), _line(2, 3, 4, "YY", "NA", "NA", "DDD", "", "Z"),
             # A stored line with a line break in it is two records.
             ",".join(broken[:20]) + "\n" + broken[20], "2007,1,1,1"]
    with open(f"{scratch}/flights/source_file=a.csv/part-0.txt", "w", encoding="utf-8") as file:
        file.write("\r\n".join(lines))
    with open(f"{scratch}/airports.csv", "w", encoding="utf-8") as file:
        file.write('"iata","airport","city","state","country","lat","long"\n"BBB","B, field",NA,"ST","USA",1.5,2.5d\n"BBB","B again","City","ST","USA",1,2\n"C""C","C","City","ST","USA",1,2\n')
    got = run_study(spark, f"{scratch}/flights", f"{scratch}/airports.csv", f"{scratch}/out", k=3)
    assert sorted((r.delay_rank, r.iata, r.total_arr_delay, r.airport, r.lon) for r in got.collect()) == [
        (1, "BBB", 540, "B again", 2.0), (1, "BBB", 540, "B, field", None), (3, 'C"C', -5, "C", 2.0)]
    out = f"{scratch}/out"
    assert sorted(_read(f"{out}/totals")) == ["BBB\t540", 'C"C\t-5', "DDD\t7"]
    assert _read(f"{out}/top") == ["BBB\t540", "DDD\t7", 'C"C\t-5']
    assert [x.split("\t")[0] for x in _read(f"{out}/report")] == ["BBB", "BBB", 'C"C']
    assert _read(f"{out}/carriers/summary") == ["XX\t10 500 -2 4 1.0 3", "YY\t-5 -5 0 0 0.0 1"]
    assert sorted(_read(f"{out}/month/files")) == sorted(["12\t-5", "1\t540", "2\t7"])
    assert sorted(_read(f"{out}/day_of_week/files")) == sorted(["3\t40", "1\t500", "4\t7", "7\t-5"])
    assert _read(f"{out}/cancellations/bins/bin=Weather-cancellation") == [lines[5]]


def test_airport_names_keep_line_breaks_and_odd_numbers_are_no_numbers(spark):
    rows = spark.createDataFrame([('"XYZ","Two\nlines \u0085x","City","ST","USA",2.5d,-1.5e1',), ('"ABC","A ""b""",NA,"","USA","7.",0x1p3',)], "line string")
    got = sorted((r.iata, r.airport, r.city, r.state, r.lat, r.lon) for r in parse_airport_lines(rows).collect())
    assert got == [("ABC", 'A "b"', None, "", 7.0, None), ("XYZ", "Two\nlines \u0085x", "City", "ST", None, -15.0)]

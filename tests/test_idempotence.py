"""Reruns over the same input leave written tables unchanged."""

import random
from datetime import datetime

import pytest

from contrail.operators import history as operators
from contrail.operators.history import merge_parsed_lines
from contrail.plans import cancellations, history, line_jobs
from contrail.sinks.writers import read_current
from contrail.sources.airport_lines import parse_airport_lines
from contrail.sources.flight_lines import parse_flight_lines
from contrail.sources.tables import FLIGHT_COLUMNS
from tests.conftest import tables


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_ingest_rerun_leaves_table_unchanged(spark, scratch):
    folder = tables("odd")
    first = _rows(line_jobs.flight_line_ingest(spark, folder, scratch + "/i"))
    lines = spark.read.parquet(f"{folder}/flight_lines.parquet")
    line_jobs.ingest_flight_lines(lines, scratch + "/i/flights", scratch + "/i/quarantine")
    again = spark.read.parquet(scratch + "/i/flights").select(*line_jobs.INGEST_COLUMNS)
    assert _rows(again) == first
    assert spark.read.parquet(scratch + "/i/quarantine").count() == lines.count() - len(first) - (
        lines.where("line LIKE '%UniqueCarrier%' OR trim(BOTH ' \\t\\r\\n' FROM line) = ''").count())


def test_merging_same_lines_twice_gives_same_table(spark, scratch):
    folder = tables("odd")
    once = _rows(history.flight_history_merge(spark, folder, scratch))
    root = scratch + "/flights"
    lines = spark.read.parquet(f"{folder}/flight_lines.parquet")
    again = history.merge_flight_lines(read_current(spark, root), lines, root, scratch + "/again")
    assert _rows(again) == once
    assert _rows(read_current(spark, root).select(*FLIGHT_COLUMNS)) == once


@pytest.mark.parametrize("task_rows", [10**6, 3])
def test_a_merge_moves_the_history_once(spark, scratch, monkeypatch, task_rows):
    r, written = random.Random(3), []

    def made_up_lines(n, day):
        texts = [f"2003,{r.randrange(1, 4)},{r.randrange(1, 5)},1,900,900,1000,1000,AA,{r.randrange(9)},N1,60,60,50,{r.randrange(99)},0,{r.choice(['ORD', 'JFK'])},SFO,100,5,5,0,,0,0,0,0,0,0" for _ in range(n)]
        rows = [("made-up", i, datetime(2004, 1, day), text) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "source_file string, line_no long, landed_at timestamp, line string")

    flights = parse_flight_lines(made_up_lines(300, 1)).withColumnRenamed("landed_at", "loaded_at").select(*FLIGHT_COLUMNS)
    lines = made_up_lines(80, 2)
    want = _rows(merge_parsed_lines(flights, parse_flight_lines(lines)).select(*FLIGHT_COLUMNS))
    write = history.write_table_version
    monkeypatch.setattr(history, "write_table_version", lambda df, *rest: written.append(df) or write(df, *rest))
    monkeypatch.setattr(operators, "TASK_ROWS", task_rows, raising=False)
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the lines were many
    try:
        merged = history.merge_flight_lines(flights, lines, scratch + "/t", scratch + "/s")
        plan = written[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert plan.count("Exchange") + plan.count("RebalancePartitions") == 1
    assert _rows(merged) == want


def test_merging_nothing_into_an_empty_history(spark, scratch):
    for name in ("flights", "flight_lines"):
        spark.read.parquet(f"{tables('odd')}/{name}.parquet").where("false").write.parquet(f"{scratch}/t/{name}.parquet")
    assert history.flight_history_merge(spark, scratch + "/t", scratch + "/out").count() == 0
    assert line_jobs.flight_line_ingest(spark, scratch + "/t", scratch + "/in").count() == 0
    assert line_jobs.cancellation_reason_bins(spark, scratch + "/t", scratch + "/bins").count() == 0


def test_partitioned_merge_twice_rewrites_only_touched_months(spark, scratch):
    from contrail.plans.history import merge_into_partitioned_history

    folder = tables("odd")
    table = scratch + "/flights"
    spark.read.parquet(f"{folder}/flights.parquet").select(*FLIGHT_COLUMNS).write.partitionBy(
        "year", "month").parquet(table)
    lines = spark.read.parquet(f"{folder}/flight_lines.parquet").where("source_file LIKE '%2003-0%'")
    merge_into_partitioned_history(spark, table, lines, scratch + "/s1")
    once = _rows(spark.read.parquet(table).select(*FLIGHT_COLUMNS))
    merge_into_partitioned_history(spark, table, lines, scratch + "/s2")
    assert _rows(spark.read.parquet(table).select(*FLIGHT_COLUMNS)) == once
    whole = merge_parsed_lines(spark.read.parquet(f"{folder}/flights.parquet"), parse_flight_lines(lines))
    assert once == _rows(whole.select(*FLIGHT_COLUMNS))


def test_late_files_add_to_the_months_they_touch(spark, scratch):
    lines = spark.read.parquet(f"{tables('odd')}/flight_lines.parquet")
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    halves = [lines.where(lines.source_file.isin(files[i::2])) for i in (0, 1)]
    for name, landings in (("once", [lines]), ("late", [*halves, halves[0]])):
        for landed in landings:
            line_jobs.ingest_flight_lines(landed, f"{scratch}/{name}/flights", f"{scratch}/{name}/quarantine")
    for part, columns in (("flights", line_jobs.INGEST_COLUMNS), ("quarantine", ["source_file", "line_no", "reason"])):
        once, late = (_rows(spark.read.parquet(f"{scratch}/{name}/{part}").select(*columns)) for name in ("once", "late"))
        assert once == late


def test_a_history_without_cancellations_gives_empty_bins(spark, scratch):
    spark.read.parquet(f"{tables('odd')}/flights.parquet").where("false").write.parquet(f"{scratch}/t/flights.parquet")
    assert cancellations.cancellation_bins_history(spark, f"{scratch}/t", f"{scratch}/bins").count() == 0


def test_a_very_long_quoted_airport_name_parses(spark):
    name = "A, " * 60_000
    lines = spark.createDataFrame([(f'"XYZ","{name}","City","ST","USA",1.5,2.5',)], "line string")
    assert parse_airport_lines(lines).first().airport == name


def test_refreshing_totals_again_changes_nothing(spark, scratch):
    folder = tables("sf0.001")
    once = sorted(map(str, history.refresh_delay_totals(spark, folder, scratch + "/t").collect()))
    lines = spark.read.parquet(f"{folder}/flight_lines.parquet")
    merged = history.flight_history_merge(spark, folder, scratch + "/m")
    history.refresh_totals(merged, lines, scratch + "/t/totals", scratch + "/again")
    stored = spark.read.parquet(scratch + "/t/totals")
    assert sorted(map(str, stored.select("year", "month", "carrier", "dest", "n_rows", "n_arrived", "total_arr_delay", "n_cancelled").collect())) == once

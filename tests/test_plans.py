"""Physical plans have the shape that keeps the jobs cheap at scale: one
shuffle per aggregate, none for binning, filters in the scan, no Python
evaluation in the core jobs."""

import re

import pytest

from contrail.operators import cancellations as C
from contrail.operators import delays as D
from contrail.operators.history import latest_versions, quality_report
from contrail.operators.joins import join_airports
from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


@pytest.fixture(scope="module")
def flights(spark):
    return spark.read.parquet(f"{tables('sf0.01')}/flights.parquet")


def test_top_airports_one_shuffle_and_broadcast_of_the_top(spark, flights):
    airports = spark.read.parquet(f"{tables('sf0.01')}/airports.parquet")
    plan = _plan(join_airports(D.top_destinations(flights, 25), airports, "dest", keyed_is_bounded=True))
    assert _shuffles(plan) == 1
    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(arr_delay)]" in plan


def test_carrier_summary_one_shuffle_pruned_scan(flights):
    plan = _plan(D.carrier_summary(flights))
    assert _shuffles(plan) == 1
    assert "ReadSchema: struct<carrier:string,arr_delay:int,dep_delay:int>" in plan


def test_bins_need_no_shuffle(flights):
    assert _shuffles(_plan(C.label_cancellations(flights))) == 0


@pytest.mark.parametrize("build", [D.best_time_to_fly, D.delay_by_hour, D.route_delay_summary,
                                   D.travel_recommendations, D.rolling_airport_delay])
def test_no_python_evaluation(flights, build):
    plan = _plan(build(flights))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_calendar_total_partial_aggregation(flights):
    plan = _plan(D.total_arrival_delay(flights, "month"))
    assert plan.count("HashAggregate") == 2 and _shuffles(plan) == 1


def test_projection_reaches_the_scan(flights):
    from contrail.operators.filters import project_delays

    plan = _plan(project_delays(flights, "dest"))
    assert "ReadSchema: struct<arr_delay:int,dest:string>" in plan or \
        "ReadSchema: struct<dest:string,arr_delay:int>" in plan


def test_raw_lines_are_split_once(spark):
    from contrail.plans import line_jobs as J
    from contrail.sources import flight_lines as L

    lines = spark.read.parquet(f"{tables('sf0.01')}/flight_lines.parquet")
    rows = J.positions(lines, carrier=L.CARRIER, arr_delay=L.ARR_DELAY, dep_delay=L.DEP_DELAY, dest=L.DEST)
    for df in (D.total_arrival_delay(rows, "dest"), D.carrier_summary(rows), J.bin_cancelled_lines(lines)):
        assert _plan(df).count("split(") == 1


def test_history_reports_scan_the_flights_once(flights):
    for build in (D.best_time_to_fly, D.travel_recommendations):
        assert _plan(build(flights)).count("FileScan") == 1


def _before_shuffle(df):
    """The steps of a plan that run on the input as it is split."""
    return _plan(df).rsplit("Exchange", 1)[1]


def test_no_input_split_is_sorted_for_the_latest_versions(flights):
    assert "Sort" not in _before_shuffle(latest_versions(flights))


def test_no_input_split_is_held_for_the_quality_report(flights):
    assert "Aggregate" not in _before_shuffle(quality_report(flights))

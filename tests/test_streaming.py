"""Streaming jobs: tables landed as several files, processed in more than
one run from the same checkpoint, give the batch result with nothing lost
or repeated."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from contrail.models.cancellation_risk import score_requests
from contrail.plans import line_jobs, models, streams
from contrail.plans.requests import REQUEST_RESOLUTION_SQL, resolved_requests
from contrail.sources.flight_lines import parse_flight_lines, reject_flight_lines
from contrail.streaming import jobs
from tests.conftest import tables
from tests.oracle import duck


def _land(table: pd.DataFrame, folder: str, parts: list[int]) -> None:
    """Write row ranges of ``table`` as separate Parquet files."""
    os.makedirs(folder, exist_ok=True)
    bounds = [0, *np.cumsum(parts)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        pq.write_table(pa.Table.from_pandas(table.iloc[a:b], preserve_index=False),
                       f"{folder}/part-{len(os.listdir(folder)):04d}-{i}.parquet")


def _split(n, k):
    return [n // k + (1 if i < n % k else 0) for i in range(k)]


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


@pytest.fixture()
def landing(scratch):
    return os.path.join(scratch, "tables")


def test_dedup_stream_restart(spark, landing, scratch):
    src = pd.read_parquet(f"{tables('odd')}/risk_requests.parquet").sort_values("received_at", kind="stable")
    half = len(src) // 2
    out = os.path.join(scratch, "out")
    _land(src.iloc[:half], f"{landing}/risk_requests.parquet", _split(half, 3))
    streams.request_dedup_stream(spark, landing, out)
    _land(src.iloc[half:], f"{landing}/risk_requests.parquet", _split(len(src) - half, 2))
    got = streams.request_dedup_stream(spark, landing, out)
    assert got.count() == src.request_id.nunique()
    batch = spark.read.parquet(f"{tables('odd')}/risk_requests.parquet").dropDuplicates(["request_id"])
    assert _rows(got) == _rows(batch)


def test_requests_do_not_depend_on_batches_or_order(spark, scratch):
    """Files in stored order, so out of time order, one per batch and over a
    restart, give what a single batch gives."""
    src = pd.read_parquet(f"{tables('odd')}/risk_requests.parquet")
    _land(src, f"{scratch}/one/risk_requests.parquet", [len(src)])
    half = len(src) // 2
    for job in (streams.request_dedup_stream, streams.request_volume_windows):
        landing, out = f"{scratch}/{job.__name__}", f"{scratch}/{job.__name__}-out"
        once = job(spark, f"{scratch}/one", f"{out}/one")
        _land(src.iloc[:half], f"{landing}/risk_requests.parquet", _split(half, 3))
        job(spark, landing, f"{out}/many", max_files_per_trigger=1)
        _land(src.iloc[half:], f"{landing}/risk_requests.parquet", _split(len(src) - half, 3))
        assert _rows(job(spark, landing, f"{out}/many", max_files_per_trigger=1)) == _rows(once)


def test_late_requests_count_in_their_own_window(spark, scratch):
    """Made-up requests: the last file brings one that is a day late, and a repeat."""
    t = lambda text: pd.Timestamp(text, tz="UTC")
    rows = [("a", t("2020-01-02 10:10"), t("2020-01-02 10:11")), ("b", t("2020-01-02 10:20"), t("2020-01-02 10:21")),
            ("c", t("2020-01-02 15:00"), t("2020-01-02 15:00")), ("d", t("2020-01-01 09:00"), t("2020-01-02 15:01")),
            ("a", t("2020-01-02 10:10"), t("2020-01-02 10:11"))]
    src = pd.DataFrame(rows, columns=["request_id", "requested_at", "received_at"]).astype(
        {c: "datetime64[us, UTC]" for c in ("requested_at", "received_at")})
    _land(src, f"{scratch}/t/risk_requests.parquet", [1] * len(src))
    got = streams.request_volume_windows(spark, f"{scratch}/t", f"{scratch}/out", max_files_per_trigger=1)
    hours = {(r.h, r.n_requests, r.n_late) for r in got.selectExpr("date_format(window_start, 'dd HH') h", "*").collect()}
    assert hours == {("02 10", 2, 0), ("02 15", 1, 0), ("01 09", 0, 1)}


def test_hours_are_emitted_when_due_and_again_when_late_requests_change_them(spark, scratch):
    """Made-up requests, one for each batch."""
    t = lambda text: pd.Timestamp(f"2020-01-02 {text}", tz="UTC")
    rows = [("a", t("10:10"), t("10:11")), ("b", t("12:59"), t("13:00")), ("c", t("13:00"), t("13:01")), ("d", t("10:30"), t("13:30")),
            ("e", t("10:40"), t("12:00")), ("e", t("10:40"), t("12:00")), ("f", t("23:00"), t("02:00")), ("g", t("20:00"), t("23:59"))]
    src = pd.DataFrame(rows, columns=["request_id", "requested_at", "received_at"]).astype(
        {c: "datetime64[us, UTC]" for c in ("requested_at", "received_at")})
    _land(src.iloc[:4], f"{scratch}/t/risk_requests.parquet", [1] * 4)
    streams.request_volume_windows(spark, f"{scratch}/t", f"{scratch}/out", max_files_per_trigger=1)
    _land(src.iloc[4:], f"{scratch}/t/risk_requests.parquet", [1] * 4)
    streams.request_volume_windows(spark, f"{scratch}/t", f"{scratch}/out", max_files_per_trigger=1)
    emitted = spark.read.parquet(f"{scratch}/out/windows/emitted").selectExpr("batch", "date_format(window_start, 'HH') h", "n_requests", "n_late")
    found = sorted(map(tuple, emitted.collect()))
    # 10:00 to 11:00 is due from 13:00 on; request f is early and moves the time to 23:00.
    assert found == [(2, "10", 1, 0), (3, "10", 1, 1), (4, "10", 2, 1), (6, "12", 1, 0), (6, "13", 1, 0), (7, "20", 0, 1)]


def test_a_batch_opens_only_the_days_it_brings(spark, scratch, monkeypatch):
    """Made-up requests over many days; the folders that each batch reads."""
    day = lambda i: pd.Timestamp("2020-01-01", tz="UTC") + pd.Timedelta(days=i)
    src = pd.DataFrame([(i // 2, day(i // 2), day(i // 2)) for i in range(12)], columns=["request_id", "requested_at", "received_at"]).astype(
        {c: "datetime64[us, UTC]" for c in ("requested_at", "received_at")})
    opened, days_of = [], jobs._days
    monkeypatch.setattr(jobs, "_days", lambda spark, root, schema, days: opened.append(len(days)) or days_of(spark, root, schema, days))
    _land(src, f"{scratch}/t/risk_requests.parquet", [1] * len(src))
    assert streams.request_dedup_stream(spark, f"{scratch}/t", f"{scratch}/out", max_files_per_trigger=1).count() == 6
    assert opened == [1] * 24


def test_lines_without_a_good_one_give_an_empty_table(spark, scratch):
    _land(pd.DataFrame([("f", 1, pd.Timestamp("2020-01-01", tz="UTC"), "cut,short")], columns=["source_file", "line_no", "landed_at", "line"]).astype(
        {"landed_at": "datetime64[us, UTC]"}), f"{scratch}/t/flight_lines.parquet", [1])
    assert streams.incremental_line_ingest_stream(spark, f"{scratch}/t", f"{scratch}/out").count() == 0


def test_running_totals_restart(spark, landing, scratch):
    src = pd.read_parquet(f"{tables('odd')}/flights.parquet")
    out = os.path.join(scratch, "out")
    third = len(src) // 3
    _land(src.iloc[:third], f"{landing}/flights.parquet", [third])
    streams.streaming_delay_by_destination(spark, landing, out + "/d")
    streams.streaming_cancellation_counts(spark, landing, out + "/c")
    _land(src.iloc[third:], f"{landing}/flights.parquet", _split(len(src) - third, 2))
    d = streams.streaming_delay_by_destination(spark, landing, out + "/d", max_files_per_trigger=1)
    c = streams.streaming_cancellation_counts(spark, landing, out + "/c", max_files_per_trigger=1)
    f = src[src.arr_delay.notna()]
    exp = f.groupby("dest").agg(t=("arr_delay", "sum"), n=("arr_delay", "size"))
    assert {(r.dest, r.total_arr_delay, r.n_flights) for r in d.collect()} == {
        (k, int(v.t), int(v.n)) for k, v in exp.iterrows()}
    assert c.agg({"n_cancelled": "sum"}).first()[0] == int((src.cancelled != 0).sum())


def test_line_ingest_stream_restart(spark, landing, scratch):
    src = pd.read_parquet(f"{tables('odd')}/flight_lines.parquet")
    out = os.path.join(scratch, "out")
    half = len(src) // 2
    _land(src.iloc[:half], f"{landing}/flight_lines.parquet", _split(half, 2))
    streams.incremental_line_ingest_stream(spark, landing, out)
    streams.incremental_line_ingest_stream(spark, landing, out)
    _land(src.iloc[half:], f"{landing}/flight_lines.parquet", _split(len(src) - half, 3))
    got = streams.incremental_line_ingest_stream(spark, landing, out)
    lines = spark.read.parquet(f"{tables('odd')}/flight_lines.parquet")
    expected = parse_flight_lines(lines).select(*line_jobs.INGEST_COLUMNS)
    assert _rows(got) == _rows(expected)
    rejects = spark.read.parquet(f"{out}/quarantine")
    assert rejects.count() == reject_flight_lines(lines).count()


OUTCOMES_SQL = REQUEST_RESOLUTION_SQL.removesuffix("SELECT * FROM v") + """,
k AS (SELECT v.request_id, v.dest_code, make_date(f.year, f.month, f.day_of_month) AS flight_date, f.dest, f.cancelled IS DISTINCT FROM 0 AS cancelled
      FROM v JOIN flights f ON v.valid AND f.carrier = v.carrier AND f.flight_num = v.flight_num AND f.origin = v.origin_code
           AND f.loaded_at >= v.requested_at AND f.loaded_at <= v.requested_at + INTERVAL 60 DAY
      QUALIFY ROW_NUMBER() OVER (PARTITION BY v.request_id, f.year, f.month, f.day_of_month ORDER BY f.loaded_at DESC, f.source_file DESC) = 1)
SELECT request_id, MIN(flight_date) AS flight_date, arg_min(cancelled, flight_date) AS cancelled
FROM k JOIN v USING (request_id) WHERE k.dest = k.dest_code AND flight_date >= CAST(requested_at AS DATE) GROUP BY 1
"""


def test_predictions_meet_their_outcome_once(spark, landing, scratch):
    """Flights and requests land in parts, over a restart."""
    source = tables("sf0.01")
    os.makedirs(landing)
    pq.write_table(pq.read_table(f"{source}/airports.parquet"), f"{landing}/airports.parquet")
    model = os.path.join(scratch, "model")
    models.train_cancellation_risk(spark, tables("sf0.001"), model)
    flights = pd.read_parquet(f"{source}/flights.parquet").sort_values("loaded_at", kind="stable")
    requests = pd.read_parquet(f"{source}/risk_requests.parquet").sort_values("received_at", kind="stable")
    flights = flights[flights.loaded_at >= requests.requested_at.min()]
    for part in (0, 1):
        for name, table in (("flights", flights), ("risk_requests", requests)):
            half = len(table) // 2
            rows = table.iloc[half:] if part else table.iloc[:half]
            _land(rows, f"{landing}/{name}.parquet", _split(len(rows), 2))
        got = streams.prediction_outcome_stream(spark, landing, os.path.join(scratch, "out"), model, max_files_per_trigger=1)
    got = got.collect()
    want = duck(source).execute(OUTCOMES_SQL).fetchall()
    assert sorted((r.request_id, r.flight_date, r.cancelled) for r in got) == sorted(want) and want
    assert all(0 <= r.p_cancel <= 1 for r in got)


def test_stream_scoring_equals_batch_scoring(spark, landing, scratch):
    src = pd.read_parquet(f"{tables('sf0.01')}/risk_requests.parquet")
    os.makedirs(landing, exist_ok=True)
    pq.write_table(pq.read_table(f"{tables('sf0.01')}/airports.parquet"), f"{landing}/airports.parquet")
    _land(src, f"{landing}/risk_requests.parquet", _split(len(src), 3))
    model_path = os.path.join(scratch, "model")
    models.train_cancellation_risk(spark, tables("sf0.01"), model_path)
    got = streams.stream_cancellation_risk(spark, landing, os.path.join(scratch, "out"), model_path)
    assert got.count() == len(src)
    from pyspark.ml import PipelineModel

    batch = score_requests(PipelineModel.load(model_path), resolved_requests(spark, tables("sf0.01")),
                           ["request_id"])
    b = {r.request_id: r.p_cancel for r in batch.collect()}
    for r in got.collect():
        if b[r.request_id] is None:
            assert r.p_cancel is None
        else:
            assert r.p_cancel == pytest.approx(b[r.request_id], rel=1e-12)
            assert 0 <= r.p_cancel <= 1

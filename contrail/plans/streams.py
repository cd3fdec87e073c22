"""Streaming jobs run to completion over what has landed.

Each job streams its source table with an available-now trigger, so it
processes everything that has arrived, records its progress in the
checkpoint folder and stops; the next run resumes from there.
``max_files_per_trigger`` splits a backlog of landed files into bounded
micro-batches. The returned
DataFrame reads the job's committed output.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.models.cancellation_risk import fit_risk_model
from contrail.plans.models import train_cancellation_risk
from contrail.session import run_folder
from contrail.sinks.writers import read_current
from contrail.sources.flight_lines import parse_flight_lines
from contrail.sources.tables import airports, flights, read_table
from contrail.streaming import jobs as J
from contrail.streaming.sources import stream_table

# Models for following predictions know only what was loaded before.
KNOWN_UNTIL = "2009-01-01"


def request_dedup_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each cancellation-status request on exactly once."""
    out = out_dir or run_folder(spark, "request_dedup_stream")
    source = stream_table(spark, tables_dir, "risk_requests", max_files_per_trigger)
    J.keep_requests(source, f"{out}/requests", f"{out}/checkpoint")
    return spark.read.schema(source.schema).parquet(f"{out}/requests").select(*source.columns)


def request_volume_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts of on-time and late requests. Returns all hours so far;
    ``windows/emitted`` below ``out_dir`` has those that each batch emitted."""
    out = out_dir or run_folder(spark, "request_volume_windows")
    source = stream_table(spark, tables_dir, "risk_requests", max_files_per_trigger)
    J.keep_requests(source, f"{out}/requests", f"{out}/checkpoint", f"{out}/windows")
    return read_current(spark, f"{out}/windows/state").select("window_start", "n_requests", "n_late")


def streaming_delay_by_destination(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-destination delay totals kept current as flight rows stream in."""
    out = out_dir or run_folder(spark, "streaming_delay_by_destination")
    source = stream_table(spark, tables_dir, "flights", max_files_per_trigger)
    J.snapshot_aggregate(J.running_delay_by_destination(source), f"{out}/totals", f"{out}/checkpoint")
    return read_current(spark, f"{out}/totals")


def streaming_cancellation_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly cancellation counts by reason kept current as rows stream in."""
    out = out_dir or run_folder(spark, "streaming_cancellation_counts")
    source = stream_table(spark, tables_dir, "flights", max_files_per_trigger)
    J.snapshot_aggregate(J.running_cancellation_counts(source), f"{out}/counts", f"{out}/checkpoint")
    return read_current(spark, f"{out}/counts").select("year", "month", "reason", "n_cancelled")


def incremental_line_ingest_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed flight lines continuously with checkpointed progress."""
    from contrail.plans.line_jobs import INGEST_COLUMNS

    out = out_dir or run_folder(spark, "incremental_line_ingest_stream")
    source = stream_table(spark, tables_dir, "flight_lines", max_files_per_trigger)
    J.ingest_line_stream(source, f"{out}/flights", f"{out}/quarantine", f"{out}/checkpoint")
    schema = parse_flight_lines(source).schema  # without a good line there is no file to take it from
    return spark.read.schema(schema).parquet(f"{out}/flights").select(*INGEST_COLUMNS)


def stream_cancellation_risk(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             model_path: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Score requests as they arrive with the saved risk model. Without a
    ``model_path`` the model is first fitted on the history and saved."""
    out = out_dir or run_folder(spark, "stream_cancellation_risk")
    if model_path is None:
        model_path = f"{out}/model"
        train_cancellation_risk(spark, tables_dir, model_path)
    model = PipelineModel.load(model_path)
    source = stream_table(spark, tables_dir, "risk_requests", max_files_per_trigger)
    scored = J.score_request_stream(source, airports(spark, tables_dir), model)
    J.append_to_files(scored, f"{out}/scores", f"{out}/checkpoint")
    return spark.read.schema(scored.schema).parquet(f"{out}/scores").select("request_id", "received_at", "p_cancel")


def prediction_outcome_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, model_path: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow served cancellation predictions until their flights are loaded.

    Without a ``model_path`` the model learns from what was loaded up to
    KNOWN_UNTIL and is saved. Flights loaded before the first request cannot
    settle any and do not enter the join."""
    out = out_dir or run_folder(spark, "prediction_outcome_stream")
    history = flights(spark, tables_dir)
    if model_path is None:
        model_path = f"{out}/model"
        fit_risk_model(history.where(F.col("loaded_at") < KNOWN_UNTIL)).write().overwrite().save(model_path)
    first = read_table(spark, tables_dir, "risk_requests").agg(F.min("requested_at")).first()[0]
    requests = stream_table(spark, tables_dir, "risk_requests", max_files_per_trigger)
    loaded = stream_table(spark, tables_dir, "flights", max_files_per_trigger).where(F.col("loaded_at") >= F.lit(first).cast("timestamp"))
    outcomes = J.prediction_outcomes(requests, airports(spark, tables_dir), PipelineModel.load(model_path), loaded)
    J.append_to_files(outcomes, f"{out}/outcomes", f"{out}/checkpoint")
    return J.settled_requests(spark.read.schema(outcomes.schema).parquet(f"{out}/outcomes"))


REQUEST_DEDUP_STREAM_SQL = "SELECT DISTINCT ON (request_id) * FROM risk_requests"

REQUEST_VOLUME_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM risk_requests),
l AS (SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS window_start,
             epoch_us(received_at) - epoch_us(requested_at) > 7200000000 AS late FROM r)
SELECT window_start, COUNT(*) FILTER (WHERE NOT late) AS n_requests,
       COUNT(*) FILTER (WHERE late) AS n_late FROM l GROUP BY window_start
"""

STREAMING_DELAY_BY_DESTINATION_SQL = """
SELECT dest, CAST(SUM(arr_delay) AS BIGINT) AS total_arr_delay, COUNT(*) AS n_flights
FROM flights WHERE arr_delay IS NOT NULL GROUP BY dest
"""

STREAMING_CANCELLATION_COUNTS_SQL = """
SELECT year, month, CASE upper(cancellation_code) WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
       WHEN 'C' THEN 'NAS' WHEN 'D' THEN 'Security' ELSE 'Unknown' END AS reason, COUNT(*) AS n_cancelled
FROM flights WHERE cancelled IS DISTINCT FROM 0 GROUP BY 1, 2, 3
"""


def _ingest_sql() -> str:
    from contrail.plans.line_jobs import FLIGHT_LINE_INGEST_SQL

    return FLIGHT_LINE_INGEST_SQL


INCREMENTAL_LINE_INGEST_STREAM_SQL = _ingest_sql()

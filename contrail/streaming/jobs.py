"""Streaming transformations and the runs that drive them.

Every run keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off. Append-only outputs use Spark's file sink, whose
commit log makes each batch's files visible exactly once; running aggregates
write a full snapshot per batch, keyed by the batch id, so a replayed batch
rewrites its own snapshot instead of adding a second one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from contrail.functions.columns import flight_date
from contrail.models.cancellation_risk import score_requests
from contrail.operators.cancellations import counts_by_reason
from contrail.operators.filters import with_arrival_delay
from contrail.operators.requests import resolve_requests
from contrail.sinks.writers import write_table_version
from contrail.sources.flight_lines import checked_lines, good_rows, rejected_rows

# A request arriving this long after it was made is late.
LATE_AFTER_SECONDS = 2 * 3600

# An hour's counts are emitted this long after it has ended.
CLOSES_AFTER_SECONDS = 2 * 3600

# Flight rows loaded this long after a request can settle what became of it.
SETTLED_WITHIN = "60 DAYS"

# A request that arrives this long behind newer ones still meets its flight.
REQUESTS_LATE_BY = "7 days"

WINDOW_STATE = "window_start timestamp, n_requests long, n_late long, latest timestamp, due boolean, emit boolean"


def _days(spark: SparkSession, root: str, schema: StructType, days: list[int]) -> DataFrame:
    """Stored requests of these days only; no other folder is looked into."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    known = [path for path in (f"{root}/day={day}" for day in days) if fs.exists(jvm.org.apache.hadoop.fs.Path(path))]
    if not known:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*known)


def store_new_requests(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Store the requests of a batch that no earlier batch had, once each,
    and return them.

    Repeats of a request are identical, so they were received on the same UTC
    day. Requests are stored by day and then by batch, and a batch opens the
    folders of its own days only, however long the stream has run. A replayed
    batch rewrites its own folders and does not compare itself with them. So the
    stored requests are the same however the stream was cut into batches, in
    whatever order its files landed."""
    spark = batch.sparkSession
    day = F.coalesce(F.floor(F.unix_seconds("received_at") / 86_400), F.lit(0)).cast("int")
    new = batch.dropDuplicates(["request_id"]).withColumns({"day": day, "batch": F.lit(batch_id).cast("int")})
    days = [row.day for row in new.select("day").distinct().collect()]
    seen = _days(spark, root, new.schema, days).where(F.col("batch") < batch_id).select(F.col("day").alias("_day"), F.col("request_id").alias("_id"))
    new = new.join(seen, (F.col("day") == F.col("_day")) & F.col("request_id").eqNullSafe(F.col("_id")), "left_anti")
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(root)
    return _days(spark, root, new.schema, days).where(F.col("batch") == batch_id).select(*batch.columns)


def request_volume(requests: DataFrame) -> DataFrame:
    """On-time and late requests per UTC hour of request time, and the latest
    time of an on-time one."""
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) > LATE_AFTER_SECONDS * 1_000_000
    return (requests.withColumn("late", late)
            .groupBy(F.window("requested_at", "1 hour"))
            .agg(F.count_if(~F.col("late")).cast("bigint").alias("n_requests"),
                 F.count_if(F.col("late")).cast("bigint").alias("n_late"),
                 F.max(F.when(~F.col("late"), F.col("requested_at"))).alias("latest"))
            .select(F.col("window.start").alias("window_start"), "n_requests", "n_late", "latest"))


def update_windows(new_requests: DataFrame, batch_id: int, root: str) -> None:
    """Add a batch's new requests to the hourly counts and emit the hours that
    are due: each once CLOSES_AFTER_SECONDS of request time have passed since its
    end, and again whenever a late request changes it.

    ``state/version=<batch>`` holds all hours after a batch. A batch reads only what
    the one before it left, and a restart goes on from there. ``emitted/batch=<batch>``
    holds what the batch emitted. Time passes with on-time requests only, so a
    late or wrongly dated one closes no hour."""
    spark = new_requests.sparkSession
    counts = request_volume(new_requests).withColumns({"due": F.lit(False), "changed": F.lit(True)})
    if batch_id:
        before = spark.read.schema(WINDOW_STATE).parquet(f"{root}/state/version={batch_id - 1}")
        counts = counts.unionByName(before.drop("emit").withColumn("changed", F.lit(False)))
    total = counts.groupBy("window_start").agg(
        F.sum("n_requests").alias("n_requests"), F.sum("n_late").alias("n_late"), F.max("latest").alias("latest"),
        F.bool_or("due").alias("was_due"), F.bool_or("changed").alias("changed"))
    now = total.agg(F.unix_seconds(F.max("latest"))).first()[0]
    passed = F.lit(False) if now is None else F.unix_seconds("window_start") + 3600 + CLOSES_AFTER_SECONDS <= now
    due = F.col("was_due") | passed
    after = total.select("window_start", "n_requests", "n_late", "latest", due.alias("due"), (due & (F.col("changed") | ~F.col("was_due"))).alias("emit"))
    path = write_table_version(after, f"{root}/state", version=batch_id)
    emitted = spark.read.schema(WINDOW_STATE).parquet(path).where("emit").select("window_start", "n_requests", "n_late")
    emitted.write.mode("overwrite").parquet(f"{root}/emitted/batch={batch_id}")


def running_delay_by_destination(flights: DataFrame) -> DataFrame:
    """Signed arrival delay total and count per destination, kept current."""
    return (with_arrival_delay(flights).groupBy("dest")
            .agg(F.sum("arr_delay").cast("bigint").alias("total_arr_delay"),
                 F.count("*").alias("n_flights")))


def running_cancellation_counts(flights: DataFrame) -> DataFrame:
    """Cancellations per year, month and reason (unknown codes grouped)."""
    return counts_by_reason(flights, "year", "month", keep_unknown=True)


def score_request_stream(requests: DataFrame, airports: DataFrame, model: PipelineModel) -> DataFrame:
    """Stateless scoring: one answer per delivered request."""
    return score_requests(model, resolve_requests(requests, airports), ["request_id", "received_at"])


def prediction_outcomes(requests: DataFrame, airports: DataFrame, model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Join two streams: each resolved request with its served prediction, and
    every flight row loaded in the SETTLED_WITHIN after it that may settle it.

    Both sides carry a watermark, so a request is forgotten once its time has
    passed, and a flight row once no request from before it can still arrive.
    Requests may arrive up to REQUESTS_LATE_BY behind newer ones."""
    keep = ["request_id", "requested_at", F.col("carrier").alias("asked_carrier"), F.col("flight_num").alias("asked_num"), "origin_code", "dest_code"]
    served = (score_requests(model, resolve_requests(requests, airports).where("valid"), keep).withWatermark("requested_at", REQUESTS_LATE_BY))
    loaded = flights.select("carrier", "flight_num", "origin", "dest", "cancelled", "source_file", "loaded_at", flight_date().alias("flight_date")).withWatermark("loaded_at", "1 day")
    settles = ((F.col("carrier") == F.col("asked_carrier")) & (F.col("flight_num") == F.col("asked_num")) & (F.col("origin") == F.col("origin_code"))
               & (F.col("loaded_at") >= F.col("requested_at")) & (F.col("loaded_at") <= F.col("requested_at") + F.expr(f"INTERVAL {SETTLED_WITHIN}"))
               & (F.col("flight_date") >= F.to_date("requested_at")))
    return served.join(loaded, settles).select("request_id", "p_cancel", "dest_code", "flight_date", "loaded_at", "source_file", "dest", (~F.col("cancelled").eqNullSafe(0)).alias("cancelled"))


def settled_requests(outcomes: DataFrame) -> DataFrame:
    """What became of each request: of the rows that the stream has joined, the
    latest version of each flight counts, and the earliest flight that still goes
    to the requested destination is the one asked about. Deliveries and versions
    of a request's flight collapse here, so each request has one row."""
    latest = (outcomes.groupBy("request_id", "dest_code", "flight_date")
              .agg(F.max("p_cancel").alias("p_cancel"), F.max(F.struct("loaded_at", "source_file", "dest", "cancelled")).alias("flight")))
    first = latest.where("flight.dest = dest_code").groupBy("request_id").agg(F.min(F.struct("flight_date", "p_cancel", "flight.cancelled")).alias("found"))
    return first.select("request_id", "found.p_cancel", "found.flight_date", "found.cancelled")


def keep_requests(stream: DataFrame, requests_root: str, checkpoint_dir: str, volume_root: str | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Store each request of a stream once. With ``volume_root``, each batch
    also keeps the hourly counts of requests there (see :func:`update_windows`)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        new = store_new_requests(batch, batch_id, requests_root)
        if volume_root:
            update_windows(new, batch_id, volume_root)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if available_now:
        _finish(q)
    return q


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def append_to_files(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                    partition_by: list[str] | None = None, available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files with exactly-once commits."""
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if available_now:
        _finish(q)
    return q


def snapshot_aggregate(stream: DataFrame, out_root: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep a running aggregate's full result as one table version per
    batch; readers take the latest committed version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table_version(batch, out_root, version=batch_id)

    w = (stream.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint_dir))
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if available_now:
        _finish(q)
    return q


def ingest_line_stream(lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Validate landed lines as they arrive: good lines are appended as typed
    rows partitioned by year and month, rejects go to quarantine with their
    reason. Each output has its own checkpoint and commit log."""
    from contrail.plans.line_jobs import INGEST_COLUMNS

    checked = checked_lines(lines)
    good = good_rows(checked, ["source_file", "line_no", "landed_at"]).select(*INGEST_COLUMNS)
    bad = rejected_rows(checked)
    return [append_to_files(good, table_dir, f"{checkpoint_dir}/good", ["year", "month"], available_now),
            append_to_files(bad, quarantine_dir, f"{checkpoint_dir}/rejects", None, available_now)]

"""Jobs over raw landed text: on-time CSV lines, saved totals and airport
releases.

The classic on-time jobs read every line by position. Here each job first
projects the positions it needs into flight-shaped columns (``dest``,
``arr_delay``, ...) so the same delay operators serve typed tables and raw
lines alike; each job is one scan and one aggregate.

The classic jobs read the stored tables of ``tables_dir``, or any ``lines``
(and ``airport_list``) given instead, such as text files read with
``read_lines`` and ``read_airport_csv``; ``tables_dir`` may then be None.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.functions.columns import CANCELLATION_REASONS, parse_int
from contrail.operators import delays as D
from contrail.operators.joins import join_airports
from contrail.operators.ranking import top_k
from contrail.session import run_folder
from contrail.sinks.writers import (clustered, materialize, ordered, path_exists, report_text, write_by_bucket,
                                    write_lines, write_report)
from contrail.sources import flight_lines as L
from contrail.sources.airport_lines import parse_airport_lines
from contrail.sources.saved_totals import parse_saved_totals
from contrail.sources.tables import FLIGHT_FIELDS, airports, read_table

REPORT_COLUMNS = ["delay_rank", "iata", "total_arr_delay", "airport", "city", "state", "country",
                  "lat", "lon"]


def _lines(spark: SparkSession, tables_dir: str | None, lines: DataFrame | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "flight_lines") if lines is None else lines


def _airports(spark: SparkSession, tables_dir: str | None, airport_list: DataFrame | None) -> DataFrame:
    return airports(spark, tables_dir) if airport_list is None else airport_list


def positions(lines: DataFrame, **named: int) -> DataFrame:
    """Header-free lines with the named positions parsed: text for
    ``dest``/``carrier``, strict integers otherwise."""
    fielded = L.with_fields(L.drop_headers(lines))
    cols = []
    for name, i in named.items():
        cols.append((L.field(i) if name in ("dest", "carrier") else L.number_field(i)).alias(name))
    return L.emit(fielded, cols)


def airport_delay_report(spark: SparkSession, tables_dir: str | None, out_dir: str | None = None,
                         k: int = 25, lines: DataFrame | None = None,
                         airport_list: DataFrame | None = None) -> DataFrame:
    """The worst-airports job from raw lines: summed arrival delay per
    destination code, the top ``k``, and the top joined to airport details.

    Writes ``totals/`` and ``top/`` as ``code<TAB>total`` text and
    ``report/`` as the joined lines ordered by code. The totals are stored
    once and every later step reads the stored copy."""
    out = out_dir or run_folder(spark, "airport_delay_report")
    rows = positions(_lines(spark, tables_dir, lines), arr_delay=L.ARR_DELAY, dest=L.DEST)
    totals = materialize(D.total_arrival_delay(rows, "dest"), f"{out}/totals_table")
    write_report(totals, f"{out}/totals", "dest", "total_arr_delay")
    top = top_k(totals, [F.desc("total_arr_delay"), F.asc("dest")], k, "delay_rank")
    write_report(top, f"{out}/top", "dest", "total_arr_delay", order_by=["delay_rank"], bounded=True)
    report = join_airports(top, _airports(spark, tables_dir, airport_list), "dest", keyed_is_bounded=True)
    report = report.select(*REPORT_COLUMNS)
    write_lines(report_text(ordered(report, ["iata", "delay_rank"], bounded=True)), f"{out}/report")
    return report


def write_carrier_summary(rows: DataFrame, out: str) -> DataFrame:
    """Summarise delays per carrier and write
    ``carrier<TAB>arrMin arrMax depMin depMax mean count`` ordered by carrier."""
    summary = materialize(D.carrier_summary(rows), f"{out}/summary_table")
    write_report(summary, f"{out}/summary", "carrier", "min_arr_delay", "max_arr_delay",
                 "min_dep_delay", "max_dep_delay", "avg_dep_delay", "n_flights", order_by=["carrier"],
                 bounded=True)
    return summary


def carrier_delay_summary(spark: SparkSession, tables_dir: str | None, out_dir: str | None = None,
                          lines: DataFrame | None = None) -> DataFrame:
    """The carrier summary job from raw lines."""
    rows = positions(_lines(spark, tables_dir, lines), carrier=L.CARRIER, arr_delay=L.ARR_DELAY,
                      dep_delay=L.DEP_DELAY)
    return write_carrier_summary(rows, out_dir or run_folder(spark, "carrier_delay_summary"))


def write_calendar_totals(rows: DataFrame, key: str, n: int, out: str) -> DataFrame:
    """Sum arrival delay per ``key`` and write each sum into output file
    number ``key mod n``."""
    totals = D.total_arrival_delay(rows.where(F.col(key).isNotNull()), key)
    stored = materialize(totals.select(F.pmod(F.col(key), F.lit(n)).alias("bucket"), key,
                                       "total_arr_delay"), f"{out}/totals_table")
    write_by_bucket(stored, f"{out}/files", key, "total_arr_delay", n)
    return stored


def _calendar_files(spark: SparkSession, tables_dir: str | None, out_dir: str | None, key: str,
                    position: int, n: int, job: str, lines: DataFrame | None) -> DataFrame:
    rows = positions(_lines(spark, tables_dir, lines), arr_delay=L.ARR_DELAY, **{key: position})
    return write_calendar_totals(rows, key, n, out_dir or run_folder(spark, job))


def monthly_delay_files(spark: SparkSession, tables_dir: str | None, out_dir: str | None = None,
                        lines: DataFrame | None = None) -> DataFrame:
    """Summed arrival delay per month from raw lines, each month written to
    output file ``month mod 12``."""
    return _calendar_files(spark, tables_dir, out_dir, "month", L.MONTH, 12, "monthly_delay_files", lines)


def day_of_month_delay_files(spark: SparkSession, tables_dir: str | None, out_dir: str | None = None,
                             lines: DataFrame | None = None) -> DataFrame:
    """Summed arrival delay per day of month, written to file ``day mod 31``."""
    return _calendar_files(spark, tables_dir, out_dir, "day_of_month", L.DAY_OF_MONTH, 31,
                           "day_of_month_delay_files", lines)


def day_of_week_delay_files(spark: SparkSession, tables_dir: str | None, out_dir: str | None = None,
                            lines: DataFrame | None = None) -> DataFrame:
    """Summed arrival delay per weekday, written to file ``weekday mod 7``."""
    return _calendar_files(spark, tables_dir, out_dir, "day_of_week", L.DAY_OF_WEEK, 7,
                           "day_of_week_delay_files", lines)


def bin_cancelled_lines(lines: DataFrame) -> DataFrame:
    """Cancelled lines with a reason. A line is cancelled unless field 21 is
    an integer equal to 0; field 22 (untrimmed, either case) A-D gives the
    reason, and any other code leaves the line in no bin."""
    fielded = L.with_fields(L.drop_headers(lines))
    keep = [c for c in ("source_file", "line_no") if c in lines.columns]
    parsed = L.emit(fielded, [parse_int(L.field(L.CANCELLED)).alias("flag"),
                              F.upper(L.field(L.CANCELLATION_CODE)).alias("code"), *keep, "line"])
    code = F.col("code")
    reason = None
    for letter, name in CANCELLATION_REASONS.items():
        reason = F.when(code == letter, name) if reason is None else reason.when(code == letter, name)
    return (parsed.where(~F.col("flag").eqNullSafe(F.lit(0)))
            .select(reason.alias("reason"), *keep, "line")
            .where(F.col("reason").isNotNull()))


def cancellation_reason_bins(spark: SparkSession, tables_dir: str | None, out_dir: str | None = None,
                             lines: DataFrame | None = None) -> DataFrame:
    """Route cancelled raw lines, unchanged, into one folder per reason
    (``bin=Carrier-cancellation`` and so on) and write the number of lines
    per bin. The binned lines are stored once with their provenance (a
    map-only write); the text bins and counts read that small stored copy
    instead of the landed lines."""
    out = out_dir or run_folder(spark, "cancellation_reason_bins")
    binned = materialize(bin_cancelled_lines(_lines(spark, tables_dir, lines)), f"{out}/binned_table")
    (binned.select(F.col("line").alias("value"), F.concat("reason", F.lit("-cancellation")).alias("bin"))
     .write.mode("errorifexists").partitionBy("bin").text(f"{out}/bins"))
    counts = binned.groupBy(F.concat("reason", F.lit("-cancellation")).alias("bin")).agg(
        F.count("*").alias("n_lines"))
    write_report(counts, f"{out}/counts", "bin", "n_lines", order_by=["bin"], bounded=True)
    return binned


def saved_totals_airport_report(spark: SparkSession, tables_dir: str | None, out_dir: str | None = None,
                                k: int = 25, totals: DataFrame | None = None,
                                airport_list: DataFrame | None = None) -> DataFrame:
    """Re-rank saved ``code<TAB>total`` entries, keep ``k`` and join airport
    details. Writes ``top/`` and ``report/`` text. ``totals`` takes saved
    entries from elsewhere, as ``read_saved_totals`` returns them."""
    out = out_dir or run_folder(spark, "saved_totals_airport_report")
    entries = parse_saved_totals(read_table(spark, tables_dir, "report_lines")) if totals is None else totals
    origin = [c for c in ("source_file",) if c in entries.columns]
    entries = entries.select(*origin, F.col("code").alias("dest"), F.col("total").alias("total_arr_delay"))
    top = top_k(entries, [F.desc("total_arr_delay"), F.asc("dest"), *map(F.asc, origin)], k, "delay_rank")
    write_report(top, f"{out}/top", "dest", "total_arr_delay", order_by=["delay_rank"], bounded=True)
    report = join_airports(top, _airports(spark, tables_dir, airport_list), "dest", keyed_is_bounded=True)
    report = report.select(*REPORT_COLUMNS)
    write_lines(report_text(ordered(report, ["iata", "delay_rank"], bounded=True)), f"{out}/report")
    return report


INGEST_COLUMNS = [n for n, _ in FLIGHT_FIELDS] + ["source_file", "line_no", "landed_at"]


def _replace_rows(rows: DataFrame, root: str, keys: list[str], files: DataFrame) -> None:
    """Put ``rows`` in place of all that the landed ``files`` gave to the table
    at ``root``, partitioned by ``keys``. Partitions that hold or get rows of
    these files are written anew, with what other files gave; the rest stay.

    A dynamic overwrite swaps folders only after all tasks have read, so the
    table can be its own source. It replaces only partitions that it has rows
    for, so those few that keep none are overwritten with an empty file each."""
    spark, merged, emptied = rows.sparkSession, rows, []
    if path_exists(spark, root):
        stored = spark.read.schema(rows.schema).parquet(root)
        landed = files.select(F.col("source_file").alias("landed_file"), F.lit(True).alias("landed"))
        same_file = F.col("source_file").eqNullSafe(F.col("landed_file"))
        name = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
        folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        held = (stored.select(name.alias("name"), "source_file", folder.alias("folder")).distinct().join(landed, same_file, "left")
                .groupBy("name", "folder").agg(F.count("landed").alias("replaced"), F.count_if(F.col("landed").isNull()).alias("kept")).collect())
        filled = {row.name for row in rows.select(name.alias("name")).distinct().collect()}
        touched = filled | {row.name for row in held if row.replaced}
        emptied = [row.folder for row in held if row.replaced and not row.kept and row.name not in filled]
        merged = stored.where(name.isin(*touched)).join(landed, same_file, "left_anti").unionByName(rows)
    (clustered(merged, *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(root))
    empty = spark.createDataFrame([], StructType([f for f in rows.schema if f.name not in keys])).coalesce(1)
    jvm = spark.sparkContext._jvm
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder)).toString() for folder in emptied]
    with ThreadPoolExecutor(16) as pool:  # tiny jobs that need not wait for each other
        list(pool.map(lambda path: empty.write.mode("overwrite").parquet(path), paths))


def ingest_flight_lines(lines: DataFrame, table_dir: str, quarantine_dir: str, files: DataFrame | None = None) -> None:
    """Validate lines, write good ones as typed rows partitioned by year and
    month and rejected ones, with their reason, to quarantine.

    Both writes replace all that the same files gave before, and only that:
    landing a file again leaves the tables unchanged, a corrected version leaves
    nothing of the one before it, and a late file adds to the months that it
    touches. ``files`` (source_file) names the landed files where some may have
    no line left. Lines are parsed once: the checked rows stay on the executors'
    disks until both are written."""
    files = (lines if files is None else files).select("source_file").distinct()
    checked = L.checked_lines(lines).drop("fields").persist(StorageLevel.DISK_ONLY)
    _replace_rows(L.good_rows(checked, ["source_file", "line_no", "landed_at"]), table_dir, ["year", "month"], files)
    _replace_rows(L.rejected_rows(checked), quarantine_dir, ["reason"], files)
    checked.unpersist()


def flight_line_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse landed lines into typed flight rows, quarantine rejects and
    write the typed table partitioned by year and month. Returns the
    typed rows as stored."""
    out = out_dir or run_folder(spark, "flight_line_ingest")
    lines = _lines(spark, tables_dir)
    ingest_flight_lines(lines, f"{out}/flights", f"{out}/quarantine")
    schema = L.good_rows(L.checked_lines(lines), ["source_file", "line_no", "landed_at"]).schema
    return spark.read.schema(schema).parquet(f"{out}/flights").select(*INGEST_COLUMNS)


def flight_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that fail validation, with the first failing check."""
    return L.reject_flight_lines(_lines(spark, tables_dir))


def airport_release_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed airport rows from a released quoted-CSV airport list."""
    return parse_airport_lines(read_table(spark, tables_dir, "airport_lines")).select(
        "line_no", "iata", "airport", "city", "state", "country", "lat", "lon")


# --- SQL statements of the same results ------------------------------------

_CR = "chr(13)"


def _sql_field(i: int) -> str:
    return f"string_split(line, ',')[{i + 1}]"


def _sql_int(expr: str, to: str = "INTEGER") -> str:
    t = f"trim({expr}, ' ' || {_CR})"
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {to}) END)"


_DATA = "flight_lines WHERE NOT contains(line, 'UniqueCarrier')"


def _sql_report(totals: str) -> str:
    return f"""
WITH t AS ({totals}),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_arr_delay DESC, dest) AS INTEGER) AS delay_rank,
             dest, total_arr_delay FROM t)
SELECT r.delay_rank, a.iata, r.total_arr_delay, a.airport, a.city, a.state, a.country, a.lat, a.lon
FROM r JOIN airports a ON a.iata = r.dest WHERE r.delay_rank <= 25
"""


AIRPORT_DELAY_REPORT_SQL = _sql_report(
    f"SELECT dest, CAST(SUM(d) AS BIGINT) AS total_arr_delay FROM (SELECT {_sql_field(17)} AS dest, "
    f"{_sql_int(_sql_field(14))} AS d FROM {_DATA}) WHERE d IS NOT NULL GROUP BY dest")

CARRIER_DELAY_SUMMARY_SQL = f"""
WITH p AS (SELECT {_sql_field(8)} AS carrier, {_sql_int(_sql_field(14))} AS a,
                  {_sql_int(_sql_field(15))} AS d FROM {_DATA})
SELECT carrier, MIN(a) AS min_arr_delay, MAX(a) AS max_arr_delay, MIN(d) AS min_dep_delay,
       MAX(d) AS max_dep_delay, CAST(SUM(d) AS DOUBLE) / COUNT(*) AS avg_dep_delay,
       COUNT(*) AS n_flights, CAST(SUM(d) AS BIGINT) AS sum_dep_delay
FROM p WHERE a IS NOT NULL AND d IS NOT NULL GROUP BY carrier
"""


def _sql_calendar(key: str, pos: int, n: int) -> str:
    return f"""
WITH p AS (SELECT {_sql_int(_sql_field(pos))} AS k, {_sql_int(_sql_field(14))} AS a FROM {_DATA})
SELECT CAST(((k % {n}) + {n}) % {n} AS INTEGER) AS bucket, k AS {key},
       CAST(SUM(a) AS BIGINT) AS total_arr_delay
FROM p WHERE k IS NOT NULL AND a IS NOT NULL GROUP BY k
"""


MONTHLY_DELAY_FILES_SQL = _sql_calendar("month", 1, 12)
DAY_OF_MONTH_DELAY_FILES_SQL = _sql_calendar("day_of_month", 2, 31)
DAY_OF_WEEK_DELAY_FILES_SQL = _sql_calendar("day_of_week", 3, 7)

CANCELLATION_REASON_BINS_SQL = f"""
SELECT reason, source_file, line_no, line FROM (
  SELECT CASE upper({_sql_field(22)}) WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
              WHEN 'C' THEN 'NAS' WHEN 'D' THEN 'Security' END AS reason,
         source_file, line_no, line
  FROM {_DATA} AND {_sql_int(_sql_field(21))} IS DISTINCT FROM 0)
WHERE reason IS NOT NULL
"""

SAVED_TOTALS_AIRPORT_REPORT_SQL = """
WITH e AS (
  SELECT source_file, replace(split_part(line, chr(9), 1), '"', '') AS dest,
         trim(substr(line, strpos(line, chr(9)) + 1)) AS t
  FROM report_lines WHERE strpos(line, chr(9)) > 0),
v AS (SELECT source_file, dest, CAST(t AS BIGINT) AS total_arr_delay FROM e
      WHERE regexp_matches(t, '^[+-]?[0-9]+$') AND TRY_CAST(t AS BIGINT) IS NOT NULL),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_arr_delay DESC, dest, source_file) AS INTEGER)
             AS delay_rank, dest, total_arr_delay FROM v)
SELECT r.delay_rank, a.iata, r.total_arr_delay, a.airport, a.city, a.state, a.country, a.lat, a.lon
FROM r JOIN airports a ON a.iata = r.dest WHERE r.delay_rank <= 25
"""


def _sql_checked_lines() -> str:
    cols, number_ok = [], []
    for i, (name, kind) in enumerate(FLIGHT_FIELDS):
        f = _sql_field(i)
        if kind == "int":
            cols.append(f"{_sql_int(f)} AS {name}")
            if name not in L.KEY_INTS:
                t = f"trim({f}, ' ' || {_CR})"
                number_ok.append(f"COALESCE(({t} = '' OR upper({t}) = 'NA' OR {_sql_int(f)} IS NOT NULL), false)")
        else:
            t = f"regexp_replace({f}, chr(13) || '$', '')"
            cols.append(f"CASE WHEN {t} = '' OR upper({t}) = 'NA' THEN NULL ELSE {t} END AS {name}")
    keys = " AND ".join(f"{n} IS NOT NULL" for n in L.KEY_INTS + L.KEY_TEXTS)
    return f"""
WITH d AS (SELECT * FROM flight_lines WHERE NOT contains(line, 'UniqueCarrier')
           AND trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''),
p AS (SELECT source_file, line_no, landed_at, line, len(string_split(line, ',')) AS n_fields,
             ({' AND '.join(number_ok)}) AS numbers_ok, {', '.join(cols)} FROM d),
c AS (SELECT *, CASE WHEN n_fields <> {L.N_FIELDS} THEN 'field_count'
                     WHEN NOT ({keys}) THEN 'missing_key'
                     WHEN NOT numbers_ok THEN 'bad_number' END AS reason FROM p)
"""


FLIGHT_LINE_INGEST_SQL = _sql_checked_lines() + (
    f"SELECT {', '.join(INGEST_COLUMNS)} FROM c WHERE reason IS NULL")

FLIGHT_LINE_REJECTS_SQL = _sql_checked_lines() + (
    "SELECT source_file, line_no, reason, line FROM c WHERE reason IS NOT NULL")

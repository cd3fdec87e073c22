"""Raw on-time CSV lines: header removal, positional fields, validation.

Lines are read as text, one record per line, and split on commas without
quote handling, because the on-time files carry no quoted fields. Fields are
addressed by position (0-28); a line cut short simply yields null for the
fields it lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import is_missing_text, parse_int, strip_blanks
from contrail.sources.tables import FLIGHT_FIELDS

# Marker found in every header line of an on-time file.
HEADER_MARKER = "UniqueCarrier"

# Field positions read by the classic jobs.
MONTH, DAY_OF_MONTH, DAY_OF_WEEK = 1, 2, 3
CARRIER, ARR_DELAY, DEP_DELAY, DEST = 8, 14, 15, 17
CANCELLED, CANCELLATION_CODE = 21, 22

N_FIELDS = len(FLIGHT_FIELDS)

# Fields that must hold a value for a line to be a usable flight record.
KEY_INTS = ["year", "month", "day_of_month", "day_of_week", "crs_dep_time", "flight_num"]
KEY_TEXTS = ["carrier", "origin", "dest"]

# Reasons a line is rejected, in the order they are checked.
REJECT_REASONS = ["field_count", "missing_key", "bad_number"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files as rows with a ``line`` column and their file."""
    return spark.read.text(path).select(F.col("value").alias("line"),
                                        F.col("_metadata.file_path").alias("source_file"))


def drop_headers(lines: DataFrame, line_col: str = "line", marker: str = HEADER_MARKER) -> DataFrame:
    """Drop every line containing the header marker, wherever it appears."""
    return lines.where(~F.col(line_col).contains(marker))


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields``: the line split on every comma, trailing empties kept."""
    return lines.withColumn("fields", F.split(F.col(line_col), ",", -1))


def field(i: int, fields: str = "fields") -> Column:
    """Field ``i`` of the split line, null when the line is shorter."""
    return F.get(F.col(fields), i)


def number_field(i: int, to: str = "int") -> Column:
    return parse_int(field(i), to)


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\n")) == ""


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor blank, split into fields."""
    return with_fields(drop_headers(lines).where(~_is_blank(F.col("line"))))


def _text_value(c: Column) -> Column:
    t = F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)
    return F.when(~is_missing_text(t), t)


_INT_TEXT = r"^[+-]?[0-9]+$"


def checked_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``reject_reason`` (null for a good line) and the
    typed flight columns parsed by position.

    The work is staged so every field is trimmed once and cast once: a
    number field is cast only when its trimmed text is an optional sign and
    digits (casting arbitrary text to int would go through exception
    handling, which is slow), and the reject reason reads the typed columns
    instead of parsing again."""
    df = data_lines(lines)
    ints = [(i, n) for i, (n, kind) in enumerate(FLIGHT_FIELDS) if kind == "int"]
    texts = [(i, n) for i, (n, kind) in enumerate(FLIGHT_FIELDS) if kind != "int"]
    staged = df.select("*", F.size("fields").alias("_n"),
                       *[strip_blanks(field(i)).alias(f"_t_{n}") for i, n in ints],
                       *[_text_value(field(i)).alias(n) for i, n in texts])
    typed = staged.select(
        "*", *[F.when(F.col(f"_t_{n}").rlike(_INT_TEXT), F.col(f"_t_{n}").try_cast("int")).alias(n)
               for _, n in ints])
    key_ok = F.lit(True)
    for name in KEY_INTS + KEY_TEXTS:
        key_ok = key_ok & F.col(name).isNotNull()
    numbers_ok = F.lit(True)
    for _, n in ints:
        if n not in KEY_INTS:
            t = F.col(f"_t_{n}")
            numbers_ok = numbers_ok & F.coalesce(is_missing_text(t) | F.col(n).isNotNull(), F.lit(False))
    reason = (F.when(F.col("_n") != N_FIELDS, F.lit("field_count"))
              .when(~key_ok, F.lit("missing_key"))
              .when(~numbers_ok, F.lit("bad_number")))
    keep = [c for c in df.columns] + [n for n, _ in FLIGHT_FIELDS]
    return typed.select(*keep, reason.alias("reject_reason"))


def emit(fielded: DataFrame, cols: list) -> DataFrame:
    """The columns ``cols`` of split lines, emitted by a generator: filters on
    them stay behind it, where below a plain projection they would split and
    parse each line again."""
    return fielded.select(F.inline(F.array(F.struct(*cols))))


def emit_if(checked: DataFrame, keep, cols: list) -> DataFrame:
    """Rows of ``cols`` for the checked lines where ``keep`` holds.

    The row is emitted by a generator yielding zero or one record rather
    than by a filter: a filter on the reject reason would be pushed below
    the parsing projection and evaluate the whole validation twice."""
    record = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return checked.select(F.inline(F.when(keep, F.array(record)).otherwise(
        F.array_repeat(record, 0))))


def good_rows(checked: DataFrame, extra: list[str]) -> DataFrame:
    return emit_if(checked, F.col("reject_reason").isNull(), [n for n, _ in FLIGHT_FIELDS] + extra)


def rejected_rows(checked: DataFrame) -> DataFrame:
    extra = [c for c in ("source_file", "line_no") if c in checked.columns]
    return emit_if(checked, F.col("reject_reason").isNotNull(),
                   [*extra, F.col("reject_reason").alias("reason"), "line"])


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Typed flight rows for every good line, keeping the line's provenance
    columns (source_file, line_no, landed_at) where the input has them."""
    extra = [c for c in ("source_file", "line_no", "landed_at") if c in lines.columns]
    return good_rows(checked_lines(lines), extra)


def reject_flight_lines(lines: DataFrame) -> DataFrame:
    """One row per non-header, non-blank line that fails validation, with the
    first failing check as ``reason`` and the line exactly as stored."""
    return rejected_rows(checked_lines(lines))


def read_flight_csv(spark: SparkSession, path: str, keep_raw: bool = False) -> DataFrame:
    """Typed flight rows from on-time CSV files (a file, folder or glob).

    Headers and blank lines are dropped and each line is parsed by position;
    lines that fail validation are left out (see :func:`reject_flight_lines`
    to list them). With ``keep_raw`` the original ``line`` is kept."""
    return good_rows(checked_lines(read_lines(spark, path)), ["source_file"] + (["line"] if keep_raw else []))

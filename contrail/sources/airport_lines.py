"""Quoted CSV airport releases, parsed with Spark expressions.

Each line is tokenised by a regular expression that matches one CSV field at
a time (a double-quoted field may hold commas and doubled quotes). A line is
well formed only if its tokens re-assemble into the whole line, which rejects
stray quotes without a custom parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field with its leading separator: a quoted field ("" escapes a
# quote) or an unquoted run without commas or quotes.
_TOKEN = r'(?:^|,)("[^"]*+(?:""[^"]*+)*+"|[^,"]*)'

# Casting alone would also take Java's notation, such as 2.5d.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

AIRPORT_TEXT_FIELDS = ["iata", "airport", "city", "state", "country"]
N_AIRPORT_FIELDS = 7


def _unquote(tok: Column) -> Column:
    quoted = tok.startswith('"') & tok.endswith('"') & (F.length(tok) >= 2)
    body = F.replace(F.substring(tok, F.lit(2), F.length(tok) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, body).when(tok == "NA", F.lit(None)).otherwise(tok)


def _number(tok: Column) -> Column:
    text = F.btrim(_unquote(tok))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_airport_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed airport rows from quoted CSV lines.

    Blank lines, header lines (first field ``iata``) and lines that do not
    split into exactly seven fields are skipped. Unquoted ``NA`` is null; a
    latitude or longitude that is not a number (after removing quotes) is
    null."""
    whole_line = F.col(line_col)
    line = F.when(whole_line.endswith("\r"), F.left(whole_line, F.length(whole_line) - 1)).otherwise(whole_line)
    toks = F.regexp_extract_all(line, F.lit(_TOKEN), 1)
    whole = F.regexp_extract_all(line, F.lit(_TOKEN), 0)
    keep = [c for c in lines.columns if c != line_col]
    df = (lines.select(*keep, line.alias("_line"), toks.alias("_t"), whole.alias("_w"))
          .where(F.btrim("_line") != "")
          .where((F.size("_t") == N_AIRPORT_FIELDS) & (F.array_join("_w", "") == F.col("_line"))))
    cols = [_unquote(F.get(F.col("_t"), i)).alias(n) for i, n in enumerate(AIRPORT_TEXT_FIELDS)]
    cols += [_number(F.get(F.col("_t"), 5)).alias("lat"), _number(F.get(F.col("_t"), 6)).alias("lon")]
    out = df.select(*keep, *cols)
    return out.where(~F.lower(F.col("iata")).eqNullSafe("iata"))


def read_airport_csv(spark, path: str) -> DataFrame:
    """Typed airport rows from quoted CSV files with a header line."""
    return parse_airport_lines(spark.read.text(path).withColumnRenamed("value", "line")).select(
        "iata", "airport", "city", "state", "country", "lat", "lon")

"""Saved ``code<TAB>total`` text written by an earlier totals job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_saved_totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keyed totals from saved lines: ``code`` is the text before the first
    tab with double quotes removed, ``total`` the rest trimmed of spaces as a
    64-bit integer. Lines with no tab or a non-integer total are skipped."""
    line = F.col(line_col)
    tab = F.instr(line, "\t")
    code = F.replace(F.substring_index(line, "\t", 1), F.lit('"'), F.lit(""))
    rest = F.trim(F.expr(f"substr({line_col}, instr({line_col}, '\\t') + 1)"))
    total = F.when(rest.rlike(r"^[+-]?[0-9]+$"), rest.try_cast("bigint"))
    keep = [c for c in lines.columns if c != line_col]
    return (lines.where(tab > 0)
            .select(*keep, code.alias("code"), total.alias("total"))
            .where(F.col("total").isNotNull()))


def total_text(code: Column, total: Column) -> Column:
    """``code<TAB>total``; without a code only the total, so that reading it
    back with :func:`read_exact_totals` changes nothing."""
    return F.concat_ws("\t", code, total.cast("string"))


def read_exact_totals(spark, path: str) -> DataFrame:
    """``(code, total)`` as :func:`total_text` wrote them. The total follows
    the last tab, and the code may hold any character but a line break."""
    line = F.col("value")
    total = F.substring_index(line, "\t", -1)
    code = F.when(line.contains("\t"), F.left(line, F.length(line) - F.length(total) - 1))
    return spark.read.text(path).select(code.alias("code"), total.cast("bigint").alias("total"))


def read_saved_totals(spark, path: str) -> DataFrame:
    """``(code, total)`` rows from saved ``code<TAB>total`` text files."""
    return parse_saved_totals(spark.read.text(path).withColumnRenamed("value", "line")).select(
        "code", "total")

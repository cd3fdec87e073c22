"""Output writers.

Every writer is a single Spark write job, so its output appears through the
committer at the end of the job; a failed or retried task leaves no partial
files behind.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def report_line(key: str | Column, *values: str | Column, sep: str = " ") -> Column:
    """``key<TAB>v1 v2 ...``: a keyed text report line."""
    k = F.col(key) if isinstance(key, str) else key
    vs = [F.col(v) if isinstance(v, str) else v for v in values]
    return F.concat(_text(k), F.lit("\t"), F.concat_ws(sep, *[_text(v) for v in vs]))


def report_text(report: DataFrame, key: str = "iata", total: str = "total_arr_delay",
                details: tuple = ("airport", "city", "state", "country", "lat", "lon")) -> DataFrame:
    """``key<TAB>total<TAB>details`` lines, the details space-separated."""
    parts = [_text(F.col(c)) for c in details]
    return report.select(F.concat(_text(F.col(key)), F.lit("\t"), _text(F.col(total)), F.lit("\t"),
                                  F.concat_ws(" ", *parts)).alias("value"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column DataFrame of text lines."""
    lines.write.mode(mode).text(path)


def ordered(df: DataFrame, order_by: list, bounded: bool = False) -> DataFrame:
    """Rows in a global order. An unbounded input is range-partitioned so the
    sort stays parallel; a ``bounded`` one (a top-k report, at most a few
    rows per key) is sorted in a single partition without a sampling pass."""
    if bounded:
        return df.coalesce(1).sortWithinPartitions(*order_by)
    return df.orderBy(*order_by)


def write_report(df: DataFrame, path: str, key: str, *values: str, order_by: list | None = None,
                 sep: str = " ", mode: str = "errorifexists", bounded: bool = False) -> None:
    """Write ``key<TAB>values`` lines, optionally globally ordered."""
    out = ordered(df, order_by, bounded) if order_by else df
    write_lines(out.select(report_line(key, *values, sep=sep).alias("value")), path, mode)


def write_by_bucket(df: DataFrame, path: str, key: str, value: str, n: int,
                    mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines, each row into output file number
    ``key mod n`` (file ``part-0000b``). Rows move by id, not by hash, so
    bucket b always lands in partition b."""
    bucket = F.pmod(F.col(key), F.lit(n))
    lines = df.select(bucket.alias("_b"), report_line(key, value).alias("value"))
    lines.repartitionById(n, F.col("_b")).drop("_b").write.mode(mode).text(path)


def write_bins(df: DataFrame, path: str, bin_col: str, line_col: str | None = None,
               mode: str = "errorifexists") -> None:
    """Write rows into one folder per bin value, without a shuffle. With
    ``line_col`` the rows are written as that text, unchanged; otherwise as
    Parquet with every other column."""
    if line_col:
        df.select(F.col(line_col).alias("value"), bin_col).write.mode(mode).partitionBy(bin_col).text(path)
    else:
        df.write.mode(mode).partitionBy(bin_col).parquet(path)


def clustered(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by ``cols`` ahead of a partitioned write so each output
    partition gets a few large files instead of one small file per task.
    Adaptive execution sizes the tasks: a partition value holding a large
    share of the rows is split over several tasks, small ones are merged."""
    return df.hint("rebalance", *cols)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet at ``path`` and return the stored copy. The
    result no longer depends on the plan that produced it, so later actions
    read the stored rows instead of recomputing them."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def has_version(spark: SparkSession, root: str) -> bool:
    """Whether :func:`read_current` finds a committed version."""
    return bool(_versions(spark, root))


def write_table_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                        version: int | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` in one job and
    return its folder. Readers of :func:`read_current` switch to it only once
    the job has committed, so replacing a table is atomic for them; earlier
    versions stay readable. An explicit ``version`` (such as a stream's batch
    id) is rewritten in place, so a replayed batch yields the same version."""
    spark = df.sparkSession
    if version is None:
        known = _versions(spark, root)
        version = max([int(time.time() * 1000)] + [v + 1 for v in known])
    path = f"{root.rstrip('/')}/version={version}"
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The latest committed version of a table written by
    :func:`write_table_version`. A partitioned table without rows has no
    files to take the ``schema`` from, so it must be given."""
    known = _versions(spark, root)
    if not known:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{root.rstrip('/')}/version={known[-1]}")

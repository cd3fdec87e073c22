"""Orderings, positions and top-k over aggregated rows.

Global orders use an unpartitioned window, which gathers rows into one task;
they are only ever applied after aggregation to a key whose cardinality is
bounded by the domain (airports, carriers, calendar periods). Top-k uses
``orderBy().limit()``, which Spark plans as a distributed take-ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, position: str) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``position``.
    Ties at the cut are broken by the order, so ``order`` must be total."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def positions(df: DataFrame, order: list[Column], position: str) -> DataFrame:
    """Every row with its distinct 1-based place in ``order``."""
    return df.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    position: str) -> DataFrame:
    """The first ``k`` rows of each group. Spark limits each group before
    the shuffle, so a large group never travels whole."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w).cast("int"))
            .where(F.col(position) <= k))


def competition_rank(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """``1 + number of rows in the group that sort strictly earlier``: equal
    values share a rank."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(name, F.rank().over(w).cast("int"))

"""Approximate aggregates with bounded error and mergeable state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import is_known_tail
from contrail.operators.filters import with_arrival_delay, with_known_tail

# percentile_approx accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000

# log2 of the HLL sketch's bucket count; relative standard error is about
# 1.04 / sqrt(2 ** LG_K), 0.8% at 14, and small counts are kept exactly.
HLL_LG_K = 14


# Size of the stored quantile sketches: rank error about 0.35%, also after
# any number of merges.
KLL_K = 800


def monthly_carrier_profiles(flights: DataFrame) -> DataFrame:
    """One summary per carrier and flight month that can be merged with others:
    arrivals, a quantile sketch of their delays and a sketch of the aircraft."""
    tail = F.when(is_known_tail("tail_num"), F.col("tail_num"))
    return flights.groupBy("carrier", "year", "month").agg(
        F.count("arr_delay").alias("n_arrived"), F.kll_sketch_agg_bigint(F.col("arr_delay").cast("long"), KLL_K).alias("delays"),
        F.hll_sketch_agg(tail, HLL_LG_K).alias("tails"))


def merge_profiles(profiles: DataFrame, *keys: str | Column) -> DataFrame:
    """Merge summaries that share ``keys``; the result is such a summary too."""
    return profiles.groupBy(*keys).agg(
        F.sum("n_arrived").alias("n_arrived"), F.kll_merge_agg_bigint("delays", KLL_K).alias("delays"), F.hll_union_agg("tails").alias("tails"))


def trailing_profiles(profiles: DataFrame, months: int = 12) -> DataFrame:
    """Per carrier and month with a summary, the delay percentiles and the
    number of aircraft over the ``months`` calendar months up to it. Each
    summary is copied to the months whose span it belongs to, and no flight is
    read again."""
    at = F.col("year") * 12 + F.col("month") - 1
    present = profiles.select("carrier", at.alias("span"))
    spread = profiles.withColumn("span", F.explode(F.sequence(at, at + months - 1)))
    merged = merge_profiles(spread.join(present, ["carrier", "span"], "left_semi"), "carrier", "span")
    quantile = lambda q: F.when(F.col("n_arrived") > 0, F.kll_sketch_get_quantile_bigint("delays", F.lit(q))).cast("int")
    return merged.select(
        "carrier", F.floor(F.col("span") / 12).cast("int").alias("year"), (F.col("span") % 12 + 1).cast("int").alias("month"), "n_arrived",
        quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99"), F.hll_sketch_estimate("tails").alias("n_tails"))


def delay_quantiles(flights: DataFrame, key: str = "carrier",
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per key, each a
    value present in the data. The per-key digest is merged from partial
    digests, so a dominant carrier never lands on one task whole."""
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy)
    return (with_arrival_delay(flights).groupBy(key)
            .agg(F.count("*").alias("n_flights"), q.alias("_q"))
            .select(key, "n_flights", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def distinct_tails(flights: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct tail numbers per carrier and year from HLL
    sketches, plus the exact row count."""
    return (with_known_tail(flights).groupBy("carrier", "year")
            .agg(F.count("*").alias("n_rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("tail_num", lg_k)).alias("n_tails")))

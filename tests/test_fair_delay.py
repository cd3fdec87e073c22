"""Like-for-like carrier delay against a plain least-squares solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.models.fair_delay import carrier_effects
from contrail.plans.models import like_for_like_carrier_delay
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_effects_solve_the_least_squares_problem(spark, scale):
    flights = spark.read.parquet(f"{tables(scale)}/flights.parquet")
    rows = flights.where("arr_delay IS NOT NULL").select("carrier", "origin", "dest", "month", F.expr("floor(crs_dep_time / 100) % 24"), "arr_delay").collect()
    levels = sorted({(i, r[i]) for r in rows for i in range(5)}, key=str)
    at = {level: i for i, level in enumerate(levels, 1)}
    x, y = np.zeros((len(rows), len(at) + 1)), np.array([r.arr_delay for r in rows], float)
    x[:, 0] = 1
    for k, r in enumerate(rows):
        x[k, [at[i, r[i]] for i in range(5)]] = 1
    # A row for each effect holds it near 0.
    found = np.linalg.lstsq(np.vstack([x, np.eye(len(at) + 1)[1:]]), np.concatenate([y, np.zeros(len(at))]), rcond=None)[0]
    got = like_for_like_carrier_delay(spark, tables(scale)).collect()
    assert {r.carrier: r.adjusted_arr_delay for r in got} == pytest.approx({c: y.mean() + found[i] for (unit, c), i in at.items() if unit == 0})
    assert all(r.delay_rank == 1 + sum(o.adjusted_arr_delay < r.adjusted_arr_delay for o in got) for r in got)
    later = {r.carrier: r for r in carrier_effects(flights.withColumn("arr_delay", F.col("arr_delay") + 10)).collect()}
    assert all(later[r.carrier].adjusted_arr_delay == pytest.approx(r.adjusted_arr_delay + 10) for r in got)
    assert carrier_effects(flights.where("false")).count() == 0

"""Carriers compared like for like.

A carrier that flies from busy airports at busy hours is late more often for
that alone. Here a flight's expected delay is a base plus one effect each of its
carrier, origin, destination, month and hour. The effects are those that leave
the smallest sum of squared errors, with their own squares added, which keeps
rare values near 0 and makes the solution unique.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import dep_hour
from contrail.operators.filters import with_arrival_delay

UNITS = {"carrier": F.col, "origin": F.col, "dest": F.col, "month": F.col, "hour": lambda _: dep_hour()}


def _level(unit: str) -> F.Column:
    return F.concat(F.lit(f"{unit}="), F.coalesce(UNITS[unit](unit).cast("string"), F.lit("")))


def shared_flights(flights: DataFrame) -> DataFrame:
    """(a, b, n, delay): flights and summed arrival delay of each value
    (``b`` null) and of each pair of values of two units. One scan; tasks sum
    before the shuffle, and the result grows with pairs of codes only."""
    levels = {unit: _level(unit) for unit in UNITS}
    single = [F.struct(level.alias("a"), F.lit(None).cast("string").alias("b")) for level in levels.values()]
    pairs = [F.struct(levels[x].alias("a"), levels[y].alias("b")) for x, y in combinations(levels, 2)]
    return (with_arrival_delay(flights).select(F.inline(F.array(*single, *pairs)), "arr_delay")
            .groupBy("a", "b").agg(F.count("*").alias("n"), F.sum("arr_delay").alias("delay")))


def carrier_effects(flights: DataFrame) -> DataFrame:
    """Per carrier: n_flights, avg_arr_delay, adjusted_arr_delay (the mean of
    all flights plus the carrier's effect) and delay_rank, lowest first.

    The sums determine the effects by one linear equation for each value, which
    are solved at once: their number is that of carriers, airports, months and
    hours, whatever the number of flights."""
    rows = shared_flights(flights).collect()
    single = {r.a: r for r in rows if r.b is None}
    at = {level: i for i, level in enumerate(sorted(single), 1)}  # 0 is the base
    carriers = [level for level in at if level.startswith("carrier=")]
    total = sum(single[c].n for c in carriers)
    equations, right = np.eye(len(at) + 1), np.zeros(len(at) + 1)
    equations[0, 0], right[0] = total, sum(single[c].delay for c in carriers)
    for r in rows:
        i, j = at[r.a], 0 if r.b is None else at[r.b]
        equations[i, j] = equations[j, i] = r.n
        if r.b is None:
            equations[i, i] += r.n
            right[i] = r.delay
    found = np.linalg.solve(equations, right) if total else right
    adjusted = {c: float(right[0] / total + found[at[c]]) for c in carriers}
    report = [(c.removeprefix("carrier="), single[c].n, single[c].delay / single[c].n, adjusted[c], 1 + sum(x < adjusted[c] for x in adjusted.values())) for c in carriers]
    return flights.sparkSession.createDataFrame(report, "carrier string, n_flights long, avg_arr_delay double, adjusted_arr_delay double, delay_rank int")

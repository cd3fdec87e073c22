"""Properties that hold whatever the data: bins partition the cancelled
rows, and results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from contrail.operators import cancellations as C
from contrail.operators import delays as D
from contrail.operators.filters import cancelled_flights
from tests.conftest import tables


@pytest.fixture(scope="module")
def flights(spark):
    return spark.read.parquet(f"{tables('odd')}/flights.parquet")


def test_bins_and_unknown_cover_cancelled_rows(flights):
    known = C.counts_by_reason(flights).agg(F.sum("n_cancelled")).first()[0]
    every = C.counts_by_reason(flights, keep_unknown=True)
    unknown = every.where("reason = 'Unknown'").agg(F.sum("n_cancelled")).first()[0] or 0
    assert known + unknown == cancelled_flights(flights).count()
    labelled = C.label_cancellations(flights)
    assert labelled.count() == known
    assert labelled.where(F.col("reason").isNull()).count() == 0


@pytest.mark.parametrize("build", [lambda f: D.total_arrival_delay(f, "dest"), D.carrier_summary,
                                   D.best_time_to_fly, D.rolling_airport_delay,
                                   lambda f: D.top_destinations(f, 25)])
def test_independent_of_partitioning(flights, build):
    def rows(df):
        return sorted(tuple(r) for r in df.collect())
    base = rows(build(flights))
    assert rows(build(flights.repartition(13))) == base
    assert rows(build(flights.coalesce(1))) == base

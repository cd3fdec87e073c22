"""Model jobs meet their held-out quality bars and produce valid scores."""

import pytest

from contrail.plans import models
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_cancellation_risk_auc(spark, scale):
    row = models.cancellation_risk_evaluation(spark, tables(scale)).first()
    assert row.n_train > 0 and row.n_test > 0
    assert row.auc >= 0.55


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_arrival_delay_beats_constant(spark, scale, scratch):
    row = models.arrival_delay_model(spark, tables(scale), scratch + "/m").first()
    assert row.rmse <= 0.8 * row.baseline_rmse


def test_risk_scores_one_per_request(spark, scratch):
    folder = tables("odd")
    scores = models.cancellation_risk_model(spark, folder, scratch + "/m")
    rows = scores.collect()
    assert len(rows) == len({r.request_id for r in rows})
    assert all(r.p_cancel is None or 0 <= r.p_cancel <= 1 for r in rows)
    assert any(r.p_cancel is None for r in rows) and any(r.p_cancel is not None for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_calibration_bands(spark, scale):
    rows = models.cancellation_risk_calibration(spark, tables(scale)).orderBy("risk_band").collect()
    test = spark.read.parquet(f"{tables(scale)}/flights.parquet").where(
        "year = 2008 AND cancelled IN (0, 1)").count()
    assert sum(r.n_flights for r in rows) == test
    assert all(r.min_p_cancel <= r.mean_p_cancel <= r.max_p_cancel for r in rows)
    assert [r.risk_band for r in rows] == sorted(r.risk_band for r in rows)
    assert rows[-1].observed_rate > rows[0].observed_rate


def _auc(rows, score):
    """Area under the ROC curve; ties count half."""
    below, area = 0, 0.0
    by = {}
    for r in rows:
        n = by.setdefault(r[score], [0, 0])
        n[0] += r.n_cancelled
        n[1] += r.n_flights - r.n_cancelled
    for gone, flown in (by[x] for x in sorted(by)):
        area += gone * (below + flown / 2)
        below += flown
    return area / (below * sum(r.n_cancelled for r in rows))


def test_corrected_probabilities_can_be_taken_at_face_value(spark, scratch):
    folder = tables("sf0.1")
    rows = models.calibrated_cancellation_risk(spark, folder, scratch + "/m").collect()
    known = spark.read.parquet(f"{folder}/flights.parquet").where("year = 2008 AND cancelled IN (0, 1)")
    total = sum(r.n_cancelled for r in rows)
    assert (sum(r.n_flights for r in rows), total) == tuple(known.selectExpr("count(*)", "sum(cancelled)").first())
    assert _auc(rows, "p_cancel") > max(0.55, _auc(rows, "raw_score") - 0.01)
    rows.sort(key=lambda r: r.raw_score)
    assert all(a.p_cancel <= b.p_cancel for a, b in zip(rows, rows[1:])) and 0 <= rows[0].p_cancel <= rows[-1].p_cancel <= 1

    def worst(score):
        """The largest gap between predicted and real cancellations above any bound."""
        gap, most, last = 0.0, 0.0, None
        for r in sorted(rows, key=lambda r: -r[score]):
            if r[score] != last:
                most = max(most, abs(gap))
            gap, last = gap + r[score] * r.n_flights - r.n_cancelled, r[score]
        return max(most, abs(gap))

    assert worst("p_cancel") <= total / 4


def test_an_empty_history_is_a_clear_error(spark, scratch):
    spark.read.parquet(f"{tables('odd')}/flights.parquet").where("false").write.parquet(f"{scratch}/flights.parquet")
    with pytest.raises(ValueError, match="to learn from"):
        models.cancellation_risk_evaluation(spark, scratch)


def test_risk_by_route(spark):
    folder = tables("sf0.01")
    rows = models.cancellation_risk_by_route(spark, folder).collect()
    test = spark.read.parquet(f"{folder}/flights.parquet").where("year = 2008 AND cancelled IN (0, 1)")
    assert sum(r.n_flights for r in rows) == test.count()
    assert len({(r.origin, r.dest) for r in rows}) == len(rows)
    assert all(0 <= r.mean_p_cancel <= 1 and 0 <= r.observed_rate <= 1 for r in rows)
    big = [r for r in rows if r.n_flights >= 20]
    if len(big) >= 10:
        import numpy as np
        assert np.corrcoef([r.mean_p_cancel for r in big], [r.observed_rate for r in big])[0, 1] > 0


def test_risk_by_route_and_month(spark):
    folder = tables("sf0.01")
    rows = models.cancellation_risk_by_route_month(spark, folder).collect()
    flights = spark.read.parquet(f"{folder}/flights.parquet").where("cancelled IN (0, 1)")
    n = sum(r.n_flights for r in rows)
    assert n == flights.where("year = 2008").count() and len({(r.origin, r.dest, r.month) for r in rows}) == len(rows)
    known = flights.where("year BETWEEN 1998 AND 2007").selectExpr("avg(cancelled)").first()[0]
    assert known / 2 <= sum(r.predicted_rate * r.n_flights for r in rows) / n <= known * 2
    assert all(r.observed_rate == r.n_cancelled / r.n_flights for r in rows)

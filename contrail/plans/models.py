"""Model jobs: fit, save, evaluate and score."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.models import arrival_delay, cancellation_risk, fair_delay
from contrail.plans.requests import resolved_requests
from contrail.session import run_folder
from contrail.sources.tables import flights

# The latest year of the study period, held out for evaluation.
TEST_YEAR = 2008


def cancellation_risk_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out area under the ROC curve of the cancellation risk model."""
    return cancellation_risk.evaluate(flights(spark, tables_dir), (1998, TEST_YEAR - 1), TEST_YEAR)


def train_cancellation_risk(spark: SparkSession, tables_dir: str, model_path: str) -> PipelineModel:
    """Fit the risk model on the whole history and save it for scoring jobs."""
    model = cancellation_risk.fit_risk_model(flights(spark, tables_dir))
    model.write().overwrite().save(model_path)
    return model


def cancellation_risk_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the risk model, then score each request once."""
    path = model_path or run_folder(spark, "cancellation_risk_model") + "/model"
    train_cancellation_risk(spark, tables_dir, path)
    model = PipelineModel.load(path)
    return cancellation_risk.score_requests(model, resolved_requests(spark, tables_dir), ["request_id"])


def arrival_delay_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out RMSE of the arrival delay model against a constant baseline;
    the fitted model is saved."""
    path = model_path or run_folder(spark, "arrival_delay_model") + "/model"
    _, report = arrival_delay.fit_and_evaluate(flights(spark, tables_dir), TEST_YEAR - 1, TEST_YEAR, path)
    return report


def cancellation_risk_calibration(spark: SparkSession, tables_dir: str, n_bins: int = 10) -> DataFrame:
    """Predicted against observed cancellation rate in held-out risk bands."""
    return cancellation_risk.calibration(flights(spark, tables_dir), (1998, TEST_YEAR - 1), TEST_YEAR, n_bins)


def cancellation_risk_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out mean predicted cancellation probability per route beside
    the observed cancellation rate."""
    return cancellation_risk.risk_by_route(flights(spark, tables_dir), (1998, TEST_YEAR - 1), TEST_YEAR)


def cancellation_risk_by_route_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The held-out route risk map by calendar month, for seasonal planning."""
    return cancellation_risk.risk_by_route_month(flights(spark, tables_dir), (1998, TEST_YEAR - 1), TEST_YEAR)


def calibrated_cancellation_risk(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cancellation probabilities of the test year's flights: scores learnt on
    the years up to the last but one, corrected on the year before the test
    year. Saves both models below ``out_dir`` and applies the saved ones."""
    out = out_dir or run_folder(spark, "calibrated_cancellation_risk")
    history = flights(spark, tables_dir)
    model = cancellation_risk.fit_risk_model(history, (1998, TEST_YEAR - 2))
    model.save(f"{out}/scores")
    cancellation_risk.fit_correction(model, history.where(F.col("year") == TEST_YEAR - 1)).save(f"{out}/correction")
    return cancellation_risk.calibrated_risk(PipelineModel.load(f"{out}/scores"), IsotonicRegressionModel.load(f"{out}/correction"),
                                             history.where(F.col("year") == TEST_YEAR))


def like_for_like_carrier_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers by arrival delay once the airports, months and hours that they
    fly are allowed for."""
    return fair_delay.carrier_effects(flights(spark, tables_dir))

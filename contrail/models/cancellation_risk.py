"""Cancellation risk from carrier, flight number, origin and destination.

Features are hashed (``FeatureHasher``), so the model's size is fixed by the
hash width, not by how many carriers, flights or airports the history holds,
and unseen values at scoring time need no dictionary. A logistic regression
gives a probability per request; training is MLlib's distributed L-BFGS.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import checkpoint_root

FEATURES = ["f_carrier", "f_flight", "f_origin", "f_dest", "f_carrier_flight", "f_route"]
HASH_WIDTH = 1 << 18


def _norm(c) -> F.Column:
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def risk_features(df: DataFrame, carrier: str, flight_num: str, origin: str, dest: str) -> DataFrame:
    """Model inputs as text categories; carrier-flight and route pairs add
    the interactions a linear model cannot form by itself."""
    car, fl = _norm(carrier), F.col(flight_num).cast("string")
    org, dst = _norm(origin), _norm(dest)
    return df.select("*", car.alias("f_carrier"), fl.alias("f_flight"), org.alias("f_origin"),
                     dst.alias("f_dest"), F.concat_ws("|", car, fl).alias("f_carrier_flight"),
                     F.concat_ws("|", org, dst).alias("f_route"))


def training_rows(flights: DataFrame) -> DataFrame:
    """Flights with a 0/1 cancelled flag, labelled and featurised."""
    rows = flights.where(F.col("cancelled").isin(0, 1))
    return risk_features(rows, "carrier", "flight_num", "origin", "dest").withColumn(
        "label", F.col("cancelled").cast("double"))


def risk_pipeline(reg: float = 0.001, max_iter: int = 100, more: tuple[str, ...] = ()) -> Pipeline:
    """``more`` names further text columns to learn from."""
    hasher = FeatureHasher(inputCols=[*FEATURES, *more], outputCol="features", numFeatures=HASH_WIDTH)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=0.0, maxIter=max_iter, standardization=False)
    return Pipeline(stages=[hasher, lr])


def _fit(rows: DataFrame, more: tuple[str, ...] = ()) -> PipelineModel:
    if rows.isEmpty():
        raise ValueError("no flight with a known outcome to learn from")
    return risk_pipeline(more=more).fit(rows)


def fit_risk_model(flights: DataFrame, years: tuple[int, int] | None = None) -> PipelineModel:
    """Learn from all flights, or from those of ``years`` (both included)."""
    return _fit(training_rows(flights if years is None else flights.where(F.col("year").between(*years))))


def cancel_probability(model: PipelineModel, featured: DataFrame) -> DataFrame:
    """Add ``p_cancel`` to rows that already carry the feature columns."""
    scored = model.transform(featured)
    return scored.withColumn("p_cancel", vector_to_array("probability")[1])


def score_requests(model: PipelineModel, resolved: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``p_cancel`` for resolved requests; null when a
    request did not resolve. Works on batch and streaming requests."""
    featured = risk_features(resolved, "carrier", "flight_num", "origin_code", "dest_code")
    scored = cancel_probability(model, featured)
    return scored.select(*keep, F.when(F.col("valid"), F.col("p_cancel")).alias("p_cancel"))


def evaluate(flights: DataFrame, train_years: tuple[int, int], test_year: int,
             model: PipelineModel | None = None) -> DataFrame:
    """Fit on ``train_years`` (inclusive), score ``test_year``; one row with
    the row counts and the exact area under the ROC curve. A ``model`` that
    :func:`fit_risk_model` has fitted on these years is used as it is."""
    test = training_rows(flights).where(F.col("year") == test_year)
    model = model or fit_risk_model(flights, train_years)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    auc = evaluator.evaluate(model.transform(test))
    n = flights.where(F.col("cancelled").isin(0, 1)).agg(
        F.count_if(F.col("year").between(*train_years)), F.count_if(F.col("year") == test_year)).first()
    spark: SparkSession = flights.sparkSession
    schema = T.StructType([T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
                           T.StructField("auc", T.DoubleType())])
    return spark.createDataFrame([(n[0], n[1], float(auc))], schema)


def calibration(flights: DataFrame, train_years: tuple[int, int], test_year: int,
                n_bins: int = 10, model: PipelineModel | None = None) -> DataFrame:
    """Held-out calibration: fit on ``train_years``, score ``test_year``
    and compare mean predicted probability with the observed cancellation
    rate in ``n_bins`` risk bands of roughly equal size.

    Band edges are approximate quantiles of the scores (``n_bins - 1``
    numbers come back to the driver); the rows are scored once, stored as
    two numbers each, bucketed and aggregated in one distributed pass."""
    checkpoint_root(flights.sparkSession)
    rows = training_rows(flights)
    model = model or fit_risk_model(flights, train_years)
    scored = (cancel_probability(model, rows.where(F.col("year") == test_year)).select("p_cancel", "label")
              .checkpoint())
    edges = scored.approxQuantile("p_cancel", [i / n_bins for i in range(1, n_bins)], 1e-4)
    splits = [-float("inf"), *sorted(set(edges)), float("inf")]
    banded = Bucketizer(splits=splits, inputCol="p_cancel", outputCol="band").transform(scored)
    return (banded.groupBy((F.col("band") + 1).cast("int").alias("risk_band"))
            .agg(F.count("*").alias("n_flights"), F.avg("p_cancel").alias("mean_p_cancel"),
                 F.avg("label").alias("observed_rate"), F.min("p_cancel").alias("min_p_cancel"),
                 F.max("p_cancel").alias("max_p_cancel")))


def risk_by_route(flights: DataFrame, train_years: tuple[int, int], test_year: int,
                  model: PipelineModel | None = None) -> DataFrame:
    """Held-out route risk map: fit on ``train_years``, score every flight
    of ``test_year`` and report per route (normalised codes) the flights,
    the mean predicted cancellation probability and the observed rate."""
    rows = training_rows(flights)
    model = model or fit_risk_model(flights, train_years)
    scored = cancel_probability(model, rows.where(F.col("year") == test_year))
    return (scored.groupBy(F.col("f_origin").alias("origin"), F.col("f_dest").alias("dest"))
            .agg(F.count("*").alias("n_flights"), F.avg("p_cancel").alias("mean_p_cancel"),
                 F.avg("label").alias("observed_rate")))


def risk_by_route_month(flights: DataFrame, train_years: tuple[int, int], test_year: int) -> DataFrame:
    """The route risk map by calendar month, which the model learns from too:
    per route (codes as stored) and month of ``test_year``, the flights, the
    cancelled ones, their share and the mean predicted probability."""
    rows = training_rows(flights).withColumn("f_month", F.col("month").cast("string"))
    model = _fit(more=("f_month",), rows=rows.where(F.col("year").between(*train_years)))
    scored = cancel_probability(model, rows.where(F.col("year") == test_year))
    return scored.groupBy("origin", "dest", "month").agg(
        F.count("*").alias("n_flights"), F.sum("cancelled").cast("bigint").alias("n_cancelled"),
        F.avg("cancelled").alias("observed_rate"), F.avg("p_cancel").alias("predicted_rate"))


# Share of the raw score in a corrected probability. It orders flights that the
# correction would give one value, and moves no probability by more than this.
KEPT_ORDER = 0.001

_ROUTE_FLIGHT = ["carrier", "flight_num", "origin", "dest"]


def _scored_groups(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Flights with equal features get one score: their number, the cancelled
    ones and the score."""
    groups = rows.groupBy(*_ROUTE_FLIGHT).agg(F.count("*").alias("n_flights"), F.sum("cancelled").cast("bigint").alias("n_cancelled"))
    return cancel_probability(model, risk_features(groups, *_ROUTE_FLIGHT)).select(
        *_ROUTE_FLIGHT, "n_flights", "n_cancelled", F.col("p_cancel").alias("raw_score"))


def fit_correction(model: PipelineModel, flights: DataFrame) -> IsotonicRegressionModel:
    """Learn from flights that the model has not seen how often a score comes
    true: the closest probabilities that never fall as the score rises."""
    seen = _scored_groups(model, flights.where(F.col("cancelled").isin(0, 1)))
    if seen.isEmpty():
        raise ValueError("no flight with a known outcome to correct the scores with")
    seen = seen.select("raw_score", (F.col("n_cancelled") / F.col("n_flights")).alias("rate"), F.col("n_flights").cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="raw_score", labelCol="rate", weightCol="weight", predictionCol="corrected").fit(seen)


def calibrated_risk(model: PipelineModel, correction: IsotonicRegressionModel, flights: DataFrame) -> DataFrame:
    """Per carrier, flight number and route (text as stored): flights, cancelled
    ones, the model's score and the probability that can be taken at face value."""
    scored = correction.transform(_scored_groups(model, flights.where(F.col("cancelled").isin(0, 1))))
    p = (1 - KEPT_ORDER) * F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("corrected"))) + KEPT_ORDER * F.col("raw_score")
    return scored.select(*_ROUTE_FLIGHT, "n_flights", "n_cancelled", "raw_score", p.alias("p_cancel"))

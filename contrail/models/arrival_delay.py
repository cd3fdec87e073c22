"""Arrival delay from departure delay, carrier, route and schedule.

A linear regression on the departure delay plus hashed categorical
features; MLlib trains it distributed and the model size is fixed by the
hash width.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import dep_hour

CATEGORICAL = ["carrier", "origin", "dest", "month", "day_of_week", "dep_hour"]
HASH_WIDTH = 1 << 16


def model_rows(flights: DataFrame) -> DataFrame:
    return (flights.where(F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull())
            .select("year", F.col("dep_delay").cast("double").alias("dep_delay"), "carrier", "origin",
                    "dest", "month", "day_of_week", dep_hour().alias("dep_hour"),
                    F.col("arr_delay").cast("double").alias("label")))


def delay_pipeline(reg: float = 0.01) -> Pipeline:
    hasher = FeatureHasher(inputCols=["dep_delay", *CATEGORICAL], categoricalCols=CATEGORICAL,
                           outputCol="features", numFeatures=HASH_WIDTH)
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)
    return Pipeline(stages=[hasher, lr])


def fit_and_evaluate(flights: DataFrame, last_train_year: int, test_year: int,
                     model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on years up to ``last_train_year`` and report held-out RMSE on
    ``test_year`` next to the RMSE of always predicting the training mean."""
    rows = model_rows(flights)
    train = rows.where(F.col("year") <= last_train_year)
    test = rows.where(F.col("year") == test_year)
    model = delay_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    stats = train.agg(F.count("*").alias("n"), F.avg("label").alias("mean")).first()
    pred = model.transform(test)
    err = pred.agg(F.count("*").alias("n"),
                   F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
                   F.sqrt(F.avg((F.lit(stats["mean"]) - F.col("label")) ** 2)).alias("base")).first()
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("n_train", T.LongType()), ("n_test", T.LongType()), ("rmse", T.DoubleType()),
        ("baseline_rmse", T.DoubleType()))])
    out = flights.sparkSession.createDataFrame(
        [(int(stats["n"]), int(err["n"]), err["rmse"], err["base"])], schema)
    return model, out

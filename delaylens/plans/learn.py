"""Models learned from past incidents: long-delay scoring and monthly forecasts.

Both train on history only.  The classifier is a Spark ML pipeline:
what is known when an incident is reported (service, cause, hour, weekday,
month, direction, place) is hashed to a fixed number of features, so no
vocabulary is gathered; then comes a Bernoulli naive Bayes model, whose fit
is a single aggregation pass over the training rows.  The forecast is an aggregation over monthly counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import Binarizer, FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions import hour_of_day, unified_direction

LONG_DELAY_MINUTES = 30
CATEGORICAL = ["service_type", "f_cause", "f_hour", "f_weekday", "f_month", "f_direction", "f_place"]
FEATURES = 1 << 18


def _features(road: DataFrame) -> DataFrame:
    """Model inputs derived from the columns known when an incident is reported."""
    return road.select(
        "*",
        F.upper(F.trim(F.col("Incident"))).alias("f_cause"),
        F.coalesce(hour_of_day(F.col("Time")).cast("string"), F.lit("?")).alias("f_hour"),
        F.dayofweek("Date").cast("string").alias("f_weekday"),
        F.month("Date").cast("string").alias("f_month"),
        F.coalesce(unified_direction(F.col("Direction")), F.lit("?")).alias("f_direction"),
        F.upper(F.trim(F.col("Location"))).alias("f_place"),
    )


def long_delay_classifier(road: DataFrame, split_date: str = "2023-01-01",
                          minutes: int = LONG_DELAY_MINUTES, smoothing: float = 1.0) -> DataFrame:
    """Score incidents dated on or after ``split_date`` with a model fitted on earlier ones.

    Returns one row per scored incident with its label (delay of at least
    ``minutes``) and the predicted probability of that label.  The model also
    learns from one blank incident of each kind, so that a history without
    long delays, or without any incident, still gives probabilities.
    """
    rows = _features(road.where(F.col("Date").isNotNull() & F.col("Min Delay").isNotNull()))
    rows = rows.withColumn("label", F.col("Min Delay") >= minutes)
    split = F.lit(split_date).cast("date")
    blank = road.sparkSession.range(2).select(
        *[F.lit(None).cast("string").alias(c) for c in CATEGORICAL], F.col("id").cast("double").alias("target"))
    history = rows.where(F.col("Date") < split).select(*CATEGORICAL, F.col("label").cast("double").alias("target"))
    model = Pipeline(stages=[
        FeatureHasher(inputCols=CATEGORICAL, outputCol="hashed", numFeatures=FEATURES),
        Binarizer(inputCol="hashed", outputCol="features", threshold=0.5),  # two categories may share a feature
        NaiveBayes(featuresCol="features", labelCol="target", modelType="bernoulli", smoothing=smoothing),
    ]).fit(history.unionByName(blank))
    scored = model.transform(rows.where(F.col("Date") >= split))
    return scored.select("service_type", "Date", "Time", "Location", "Incident", "label",
                         vector_to_array("probability")[1].alias("probability"))


def _days_in(month: F.Column) -> F.Column:
    return F.dayofmonth(F.last_day(month))


def monthly_incident_forecast(all_delays: DataFrame, start: str = "2023-01-01", horizon: int = 6,
                              lookback: int = 12) -> DataFrame:
    """Forecast monthly incidents per service for ``horizon`` months from ``start``.

    Only months before ``start`` are used.  A month's forecast is the median
    daily incident rate of the service's last ``lookback`` history months
    times the month's number of days, which follows short months and is not
    moved by a month that was missed or doubled up.
    """
    first = dt.date.fromisoformat(start)
    history = (all_delays.where(F.col("Date").isNotNull() & (F.col("Date") < F.lit(first)))
               .groupBy("service_type", F.trunc("Date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("incidents")))
    recent = (history.withColumn("rate", F.col("incidents") / _days_in(F.col("month")))
              .withColumn("age", F.row_number().over(
                  Window.partitionBy("service_type").orderBy(F.col("month").desc())))
              .where(F.col("age") <= lookback))
    level = recent.groupBy("service_type").agg(F.median("rate").alias("daily_rate"))
    last = F.add_months(F.lit(first), horizon - 1)
    months = level.select("service_type", "daily_rate", F.explode(
        F.sequence(F.lit(first), last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.select("service_type", "month",
                         (F.col("daily_rate") * _days_in(F.col("month"))).cast("double").alias("forecast"))

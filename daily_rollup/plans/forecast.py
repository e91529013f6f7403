"""Forecasts each station's mean temperature one day ahead with a stored linear model.

The model is learned once from past days and saved; later days are forecast from it
without learning again. A forecast for a day reads only earlier days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daily_rollup.functions.dates import day_date
from daily_rollup.functions.measures import valid_temp
from daily_rollup.schema import DAY_KEYS

KEYS = list(DAY_KEYS)

#: What the forecast is made from, as differences from the station's mean of the day before:
#: its means of the last 3, 7 and 30 days, and all stations' mean of the day before against their last 7 days.
FEATURES = ["last_3", "last_7", "last_30", "network"]


def _means_before(name: str, days: int, *keys: str):
    return F.avg(name).over(Window.partitionBy(*keys).orderBy("number").rangeBetween(-days, -1))


def forecast_inputs(obs: DataFrame) -> DataFrame:
    """Station-days that follow a day with a mean: ``actual``, ``persistence`` and the features."""
    means = obs.where(F.col("station_id").isNotNull() & valid_temp()).groupBy("station_id", *KEYS).agg(F.avg("temp").alias("actual"))
    means = means.withColumn("number", F.unix_date(day_date()))
    # One row per day: each day's mean goes to the seven days after it.
    days = means.groupBy("number").agg(F.avg("actual").alias("mean"))
    ahead = days.select(F.explode(F.sequence(F.col("number") + 1, F.col("number") + 7)).alias("number"), F.col("number").alias("from"), "mean")
    network = ahead.groupBy("number").agg((F.avg("mean") - F.max_by("mean", "from")).alias("network"))
    own = means.withColumns({"persistence": _means_before("actual", 1, "station_id")} | {f"last_{n}": _means_before("actual", n, "station_id") for n in (3, 7, 30)})
    own = own.where("persistence IS NOT NULL").join(network, "number")
    return own.withColumns({f"last_{n}": F.col(f"last_{n}") - F.col("persistence") for n in (3, 7, 30)})


def _assembled(inputs: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(inputs)


def learn_forecast(obs: DataFrame, until: dt.date, folder: str) -> None:
    """Learns from the days before ``until`` and saves the model in a new folder."""
    known = forecast_inputs(obs.where(day_date() < F.lit(until))).withColumn("change", F.col("actual") - F.col("persistence"))
    if known.isEmpty():
        raise ValueError(f"no station has temperatures on two days in a row before {until}")
    LinearRegression(labelCol="change", regParam=1e-6).fit(_assembled(known)).save(folder)


def forecast_next_day_temp(obs: DataFrame, folder: str, start: dt.date) -> DataFrame:
    """Each station's actual and forecast mean from ``start`` on, beside the guess that it stays as the day before."""
    model = LinearRegressionModel.load(folder).setPredictionCol("change")
    # Features look back 30 days at most.
    inputs = forecast_inputs(obs.where(day_date() >= F.lit(start - dt.timedelta(days=30)))).where(day_date() >= F.lit(start))
    forecast = model.transform(_assembled(inputs))
    return forecast.select("station_id", *KEYS, "actual", "persistence", (F.col("persistence") + F.col("change")).alias("predicted"))

"""The climate yearbook: one table of monthly and yearly temperatures with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daily_rollup.functions.measures import clean


def regional_rollup(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Temperatures per station, province and network, by producer month and year.

    Readings are reduced to one row per station and month, and grouping sets then
    build all six levels from these. ``area`` and ``span`` say what a row sums up,
    so that a group of unknown stations or provinces is not taken for a subtotal."""
    temp = clean("temp")
    months = obs.groupBy("station_id", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(temp).alias("total"), F.count(temp).alias("valid"), F.min(temp).alias("low"), F.max(temp).alias("high")
    )
    located = months.join(stations.select("station_id", "province").distinct(), "station_id", "left")
    province, station, year, month = (F.col(c) for c in ("province", "station_id", "year", "month"))
    levels = [[province, station, year, month], [province, station, year], [province, year, month], [province, year], [year, month], [year]]
    area = F.when(F.grouping("station_id") == 0, "station").when(F.grouping("province") == 0, "province").otherwise("network")
    span = F.when(F.grouping("month") == 0, "month").otherwise("year")
    # The grouped station_id is null in subtotals, so stations are counted by a copy.
    rolled = located.withColumn("station", station).groupingSets(levels, province, station, year, month).agg(
        area.alias("area"), span.alias("span"), F.sum("rows").alias("readings"), F.count_distinct("station").alias("stations"),
        (F.sum("total") / F.sum("valid")).alias("mean_temp"), F.min("low").alias("min_temp"), F.max("high").alias("max_temp"),
    )
    return rolled.select("area", "province", "station_id", "span", "year", "month", "readings", "stations", "mean_temp", "min_temp", "max_temp")

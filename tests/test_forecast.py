import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from daily_rollup.plans.forecast import forecast_next_day_temp, learn_forecast
from tests.builders import observations_df, reading

START = dt.date(2024, 10, 1)


def _year(noise=2.0):
    """Made-up daily temperatures of six stations: a yearly wave and daily noise."""
    draw, rows = random.Random(3), []
    for number in range(320):
        day = dt.date(2024, 1, 10) + dt.timedelta(days=number)
        for station in range(6):
            temp = 12 - 14 * math.cos(number / 58) + station + draw.gauss(0, noise)
            rows.append(reading("A", temp, day=day, station_id=station, obs_id=len(rows)))
    return [*rows, reading("A", float("nan"), day=START, station_id=1), reading("A", -99.0, day=START, station_id=None)]


def test_forecast_beats_persistence_and_ignores_the_future(spark, scratch):
    obs = observations_df(spark, _year()).cache()
    learn_forecast(obs, START, scratch)
    found = forecast_next_day_temp(obs, scratch, START).cache()
    errors = found.agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.col("persistence") - F.col("actual"))), F.count("predicted")).first()
    assert errors[0] < 0.9 * errors[1] and errors[2] == found.count() > 300

    changed_day = F.make_date("year", "month", "day") >= F.lit(dt.date(2024, 11, 1))
    altered = obs.withColumn("temp", F.when(changed_day, F.col("temp") + 30).otherwise(F.col("temp")))
    learn_forecast(altered, START, scratch + "-altered")
    again = forecast_next_day_temp(altered, scratch + "-altered", START)
    until = F.make_date("year", "month", "day") <= F.lit(dt.date(2024, 11, 1))
    before = {tuple(r)[:4]: r["predicted"] for r in found.where(until).collect()}
    after = {tuple(r)[:4]: r["predicted"] for r in again.where(until).collect()}
    assert before.keys() == after.keys() and all(abs(before[k] - after[k]) < 1e-9 for k in before)


def test_nothing_to_learn_from_is_an_error(spark, scratch):
    with pytest.raises(ValueError, match="two days in a row"):
        learn_forecast(observations_df(spark, [reading("A", 1.0)]), START, scratch)

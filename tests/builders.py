"""Small hand-built tables for tests."""

from __future__ import annotations

import datetime as dt

from daily_rollup.schema import MEASURES, OBSERVATION_SCHEMA


def reading(
    branch_name,
    temp=None,
    day=dt.date(2024, 1, 15),
    obs_id=1,
    station_id=100,
    obs_time=None,
    loaded_at=None,
    **measures,
):
    """One observations row; unspecified measures are NULL."""
    obs_time = obs_time or dt.datetime(day.year, day.month, day.day, 12, 0)
    loaded_at = loaded_at or obs_time + dt.timedelta(minutes=5)
    values = {m: None for m in MEASURES}
    values["temp"] = temp
    values.update(measures)
    return (
        obs_id,
        station_id,
        branch_name,
        obs_time,
        *(values[m] for m in MEASURES),
        day.year,
        day.month,
        day.day,
        loaded_at,
    )


def observations_df(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)

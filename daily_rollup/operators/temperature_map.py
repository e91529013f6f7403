"""Daily temperature maps: station means interpolated to a regular grid."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daily_rollup.functions.measures import valid_temp
from daily_rollup.schema import DAY_KEYS

KEYS = list(DAY_KEYS)

EARTH_KM = 6371.0
#: Stations that a point's temperature is made from.
NEAREST = 5
#: Degrees between grid points, and the first and last latitude and longitude.
STEP = 0.25
LATITUDES = (33.25, 38.5)
LONGITUDES = (124.5, 131.5)

MAP_SCHEMA = "latitude double, longitude double, year int, month int, day int, temp double, nearest_km double, stations_used int"


def great_circle_km(latitude: np.ndarray, longitude: np.ndarray, to_latitude: np.ndarray, to_longitude: np.ndarray) -> np.ndarray:
    a, b, c, d = (np.radians(x) for x in (latitude, longitude, to_latitude, to_longitude))
    half = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))


def _axis(ends: tuple[float, float], step: float) -> np.ndarray:
    return ends[0] + step * np.arange(int(round((ends[1] - ends[0]) / step)) + 1)


def _day_map(latitudes: np.ndarray, longitudes: np.ndarray) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def interpolate(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("station_id")
        means, places, temps, nearest_km = day["mean_temp"].to_numpy(), day[["latitude", "longitude"]].to_numpy(), [], []
        for latitude in latitudes:  # a row of the grid at a time bounds the table of distances
            km = great_circle_km(latitude, longitudes[:, None], places[:, 0], places[:, 1]).round(6)
            nearest = np.argsort(km, axis=1, kind="stable")[:, :NEAREST]
            km = np.take_along_axis(km, nearest, axis=1)
            # A station on the point itself leaves the others no weight.
            weights = np.where(km[:, :1] > 0, 1 / np.maximum(km, 1e-6) ** 2, km == 0)
            temps.append((means[nearest] * weights).sum(axis=1) / weights.sum(axis=1))
            nearest_km.append(km[:, 0])
        grid = {"latitude": np.repeat(latitudes, len(longitudes)), "longitude": np.tile(longitudes, len(latitudes))}
        found = {"temp": np.concatenate(temps), "nearest_km": np.concatenate(nearest_km), "stations_used": min(len(day), NEAREST)}
        return pd.DataFrame(grid | {key: day[key].iloc[0] for key in KEYS} | found)

    return interpolate


def daily_temperature_map(
    obs: DataFrame, stations: DataFrame, latitudes: tuple[float, float] = LATITUDES, longitudes: tuple[float, float] = LONGITUDES, step: float = STEP
) -> DataFrame:
    """A temperature for every grid point and day on which any station has a clean mean.

    It is the mean of the five nearest stations that reported that day, weighted by one over
    the squared great-circle distance; stations on the point itself count alone. Equally near
    stations go by their number. Stations without a valid position are left out. A task holds
    one row per station of a day, never the readings."""
    placed = stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    means = obs.where(F.col("station_id").isNotNull() & valid_temp()).groupBy("station_id", *KEYS).agg(F.avg("temp").alias("mean_temp"))
    located = means.join(placed.select("station_id", "latitude", "longitude"), "station_id")
    return located.groupBy(*KEYS).applyInPandas(_day_map(_axis(latitudes, step), _axis(longitudes, step)), MAP_SCHEMA)

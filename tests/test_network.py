"""Stations beside their province, on hand-built readings."""

import datetime as dt
import random

from daily_rollup.operators import network
from tests.builders import observations_df, reading

REGISTER = "station_id long, branch_name string, province string, opened_on date, closed_on date"
DAY = dt.datetime(2024, 3, 1)


def _stations(spark, *ids, province="north", opened=None, closed=None):
    return spark.createDataFrame([(i, f"s{i}", province, opened, closed) for i in ids], REGISTER)


def _at(station, hours, temp, i=0):
    time = DAY + dt.timedelta(hours=hours)
    return reading("s", temp, obs_id=i, station_id=station, obs_time=time, day=time.date(), loaded_at=time)


def test_silent_hours_are_estimated_from_the_other_stations(spark):
    # Station 1 is usually 2 degrees warmer than the mean of stations 2 and 3.
    rows = [_at(1, 0, 12.0), _at(2, 0, 9.0), _at(3, 0, 11.0), _at(1, 1, -99.0), _at(2, 1, 5.0), _at(3, 1, 7.0), _at(4, 1, 50.0), _at(3, 2, float("nan"))]
    stations = _stations(spark, 1, 2, 3, opened=DAY.date(), closed=DAY.date()).union(_stations(spark, 4, province="south", opened=DAY.date(), closed=DAY.date()))
    found = network.complete_station_hour_temps(observations_df(spark, rows), stations, DAY.date(), DAY.date() + dt.timedelta(days=30))
    hours = {(r["station_id"], r["hour_start"].hour): (r["temp"], r["source"]) for r in found.collect()}
    assert len(hours) == 4 * 24
    assert hours[1, 0] == (12.0, "observed") and hours[1, 1] == (8.0, "estimated") and hours[1, 2] == (None, "missing")
    assert hours[4, 0] == (None, "missing") and hours[4, 1] == (50.0, "observed")


def test_a_planted_shift_is_found_and_steady_stations_have_none(spark):
    draw, rows = random.Random(1), []
    for day in range(100):
        common = draw.gauss(10, 5)
        rows += [_at(s, 24 * day + 12, common + draw.gauss(0, 0.3) + (3 if s == 1 and day >= 60 else 0), 10 * day + s) for s in range(1, 7)]
    found = {r["station_id"]: r for r in network.sensor_shifts(observations_df(spark, rows), _stations(spark, *range(1, 7))).collect()}
    assert found[1]["shifted"] and found[1]["break_date"] == (DAY + dt.timedelta(days=60)).date()
    assert abs(found[1]["shift"] - 3) < 0.3 and found[1]["days"] == 100
    assert max(found, key=lambda s: found[s]["t_max"]) == 1 and all(abs(found[s]["shift"]) < 1 for s in range(2, 7))


def test_constant_differences_have_no_shift(spark):
    rows = [_at(s, 24 * day, 0.1 * day + s / 3, 10 * day + s) for day in range(40) for s in (1, 2)]
    assert network.sensor_shifts(observations_df(spark, rows), _stations(spark, 1, 2)).count() == 0


def test_outages_overlap_from_their_first_to_their_last_common_instant(spark):
    # Station 1 reports at 20:00, at 02:00 and at 06:00; its silence goes on at 02:00. Exactly 3 hours are no silence.
    times = {1: [20, 26, 30], 2: [23, 27], 3: [24, 27], 4: [0]}
    rows = [_at(s, h, 1.0, 100 * s + h) for s, hours in times.items() for h in hours] + [_at(1, 20, 5.0, 900), _at(None, 0, 1.0), _at(None, 90, 1.0)]
    found = sorted(tuple(r) for r in network.overlapping_outages(observations_df(spark, rows), _stations(spark, 1, 2, 3, 4)).collect())
    hour, first = (lambda h: DAY + dt.timedelta(hours=h)), DAY.date()
    assert found == [
        ("north", first, 2, 2, hour(23), hour(24)),
        ("north", first + dt.timedelta(days=1), 2, 2, hour(24), hour(27)),
    ]

"""Silences and clock hours, which must not depend on the session's time zone."""

import datetime as dt

import pytest

from daily_rollup.operators.quality import station_hour_availability
from daily_rollup.operators.sessions import hour_summaries, longest_gaps
from tests.builders import observations_df, reading


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def _at(spark, *times):
    return observations_df(spark, [reading("a", 1.0, obs_id=i, obs_time=t, day=t.date()) for i, t in enumerate(times)])


def test_hours_around_a_clock_change(spark, zone):
    day = dt.date(2024, 3, 10)
    obs = _at(spark, *[dt.datetime(2024, 3, 10, h, 30) for h in (1, 2, 3)])
    assert hour_summaries(obs).count() == 3
    stations = spark.createDataFrame(
        [(100, "a", "p", 0.0, 0.0, 1.0, dt.date(2020, 1, 1), None)],
        "station_id long, branch_name string, province string, latitude double, longitude double, altitude_m double, opened_on date, closed_on date",
    )
    assert station_hour_availability(obs, stations, day, day).first()["reported_hours"] == 3


def test_longest_gap_of_each_month(spark, zone):
    t = [dt.datetime(2024, 3, 9, 23), dt.datetime(2024, 3, 10, 4), dt.datetime(2024, 3, 10, 9), dt.datetime(2024, 3, 10, 9, 30), dt.datetime(2024, 4, 2, 9, 30)]
    rows = [tuple(r) for r in longest_gaps(_at(spark, *t, t[1])).collect()]
    assert rows == [(100, 2024, 3, t[3], t[4], 552.0)]
    rows = [tuple(r) for r in longest_gaps(_at(spark, *t[:4])).collect()]
    assert rows == [(100, 2024, 3, t[0], t[1], 5.0)]  # the earlier of two equal silences

"""Arrival times on hand-built readings: exact ranks, ties, and requests without readings."""

import datetime as dt
import random

from pyspark.sql import functions as F

from daily_rollup.operators import arrivals
from tests.builders import observations_df, reading

T0 = dt.datetime(2024, 1, 15, 10, 59, 59, 999_990)


def test_arrival_shares_equal_those_of_the_sorted_times(spark):
    draw = random.Random(3)
    for n in (1, 2, 3, 10, 101):
        # Microseconds apart across a full hour, and hours apart, with ties.
        times = [T0 + dt.timedelta(microseconds=draw.randrange(40), hours=draw.choice([0, 0, 0, 50])) for _ in range(n)]
        obs = observations_df(spark, [reading("a", 1.0, obs_id=i, loaded_at=t) for i, t in enumerate(times)])
        times.sort()
        expected = [next(t for t in times if 100 * sum(x <= t for x in times) >= share * n) for share in (50, 90, 99, 100)]
        assert [tuple(r) for r in arrivals.day_arrival_progress(obs).collect()] == [(2024, 1, 15, n, *expected)]
    assert arrivals.day_arrival_progress(obs.limit(0)).count() == 0


def test_latest_row_before_each_time_matches_a_search_through_all(spark):
    draw = random.Random(4)
    time = lambda: T0 + dt.timedelta(minutes=draw.randrange(300) * 7)
    left = [(i, draw.choice(["a", "b", "c", None]), time()) for i in range(120)] + [(999, "a", None)]
    right = [(draw.choice(["a", "b", None]), time(), i) for i in range(150)] + [("a", None, 999)]
    asked = spark.createDataFrame(left, "i int, key string, at timestamp_ntz")
    rows = spark.createDataFrame(right, "key string, time timestamp_ntz, value int")
    found = arrivals.latest_before(asked, rows, ["key"], "at", "time", F.col("value")).collect()
    best = lambda key, at: max(((t, v) for k, t, v in right if key and at and t and k == key and t <= at), default=None)
    assert {r["i"]: r["latest"] and tuple(r["latest"]) for r in found} == {i: best(key, at) for i, key, at in left}
    assert len(found) == len(left)


def test_a_request_before_all_readings_finds_none(spark):
    obs = observations_df(spark, [reading("a", 1.0, obs_id=i, loaded_at=T0 + dt.timedelta(hours=i // 2)) for i in range(4)])
    asked = [(1, -1), (2, 0), (3, 25)]
    requests = spark.createDataFrame(
        [(i, "table", "20240115", T0 + dt.timedelta(hours=h)) for i, h in asked] + [(4, "table", "2024-01-15", T0)],
        "request_id long, job string, date_arg string, requested_at timestamp_ntz",
    )
    found = {r["request_id"]: (r["obs_id"], r["minutes_old"]) for r in arrivals.reading_before_request(requests, obs).collect()}
    assert found == {1: (None, None), 2: (1, 0), 3: (3, 24 * 60)}

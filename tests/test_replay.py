"""Replaying requests gives the table that running the table job once per request leaves."""

import datetime as dt
import random

from pyspark.sql import functions as F

from daily_rollup.plans import replay, table_job
from daily_rollup.workspace import fresh_table_name
from tests.builders import observations_df, reading

T0 = dt.datetime(2024, 1, 15)


def test_replay_equals_a_loop_over_requests(spark, scratch):
    draw = random.Random(6)
    days = [dt.date(2024, 1, d) for d in (15, 16, 17)]
    rows = [reading(draw.choice(["a", "b", None]), float(i), obs_id=i, day=draw.choice(days), loaded_at=T0 + dt.timedelta(hours=draw.randrange(96))) for i in range(40)]
    obs = observations_df(spark, rows)
    arguments = ["20240115", "20240116", "20240117", "20240118", "2024-01-15", None]
    asked = [(i, draw.choice(["table", "table", "file"]), draw.choice(arguments), T0 + dt.timedelta(hours=draw.randrange(-5, 110))) for i in range(14)]
    requests = spark.createDataFrame(asked, "request_id long, job string, date_arg string, requested_at timestamp_ntz")

    looped, replayed = fresh_table_name("looped"), fresh_table_name("replayed")
    for _, job, argument, at in sorted(asked, key=lambda r: r[3]):
        if job == "table" and argument and len(argument) == 8:
            visible = observations_df(spark, [r for r in rows if r[-1] <= at])
            table_job.publish_day_table(spark, visible, looped, argument, path=f"{scratch}/looped")
    columns = ["branch_name", "avg_temp", "year", "month", "day"]
    expected = sorted(map(str, spark.table(looped).select(columns).collect()))

    for _ in range(2):  # held days are not appended again
        rejected = replay.replay_table_requests(spark, requests, obs, replayed, path=f"{scratch}/replayed")
        assert sorted(map(str, spark.table(replayed).select(columns).collect())) == expected and expected
    assert {r["request_id"] for r in rejected.collect()} == {i for i, job, a, _ in asked if job == "table" and a in ("2024-01-15", None)}
    assert spark.table(replayed).where(F.col("published_at").isNull()).count() == 0

import datetime as dt
import random

from pyspark.sql import functions as F

from daily_rollup.plans.temperature_percentiles import add_day_sketches, rolling_percentiles
from daily_rollup.workspace import fresh_table_name
from tests.builders import observations_df, reading


def _stations(spark):
    return spark.createDataFrame([(1, "North"), (2, "North"), (3, "South")], "station_id long, province string")


def _rows(first, days, readings, seed):
    """Made-up temperatures, with odd ones among them."""
    draw, rows = random.Random(seed), []
    for number in range(days):
        day = first + dt.timedelta(days=number)
        for station in (1, 2, 3):
            if number % 5 != station:
                rows += [reading("A", round(draw.gauss(10, 5), 1), day=day, station_id=station) for _ in range(readings * station)]
        rows += [reading("A", t, day=day, station_id=s) for t, s in [(None, 1), (float("nan"), 1), (-99.0, 3), (50.0, None), (50.0, 9)]]
    return rows


def _check(found, rows):
    provinces, temps = {1: "North", 2: "North", 3: "South"}, {}
    for row in rows:
        station, temp, day = row[1], row[4], dt.date(*row[16:19])
        if station in provinces and temp is not None and temp == temp and temp != -99:
            temps.setdefault((provinces[station], day), []).append(temp)
    assert {(r["province"], dt.date(r["year"], r["month"], r["day"])) for r in found} == set(temps)
    for row in found:
        day = dt.date(row["year"], row["month"], row["day"])
        near = sorted(t for i in range(30) for t in temps.get((row["province"], day - dt.timedelta(days=i)), []))
        assert row["n"] == len(near) and row["p10"] <= row["p50"] <= row["p90"]
        for percent in (10, 50, 90):
            value, rank = row[f"p{percent}"], -(-percent * len(near) // 100)
            ranks = [i for i, t in enumerate(near, 1) if t == value]
            assert ranks and min(abs(i - rank) for i in ranks) <= 0.01 * len(near)


def test_thresholds_keep_their_rank_bound(spark, scratch):
    for readings in (1, 60):
        rows, table = _rows(dt.date(2024, 1, 20), 40, readings, readings), fresh_table_name("sketches")
        add_day_sketches(spark, observations_df(spark, rows), _stations(spark), table, path=f"{scratch}/{readings}")
        _check(rolling_percentiles(spark.table(table)).collect(), rows)


def test_a_new_day_adds_its_own_sketch_only(spark, scratch):
    rows, table = _rows(dt.date(2024, 2, 1), 3, 2, 1), fresh_table_name("sketches")
    add_day_sketches(spark, observations_df(spark, rows), _stations(spark), table, path=scratch)
    before = {tuple(r) for r in spark.table(table).withColumn("sketch", F.hex("sketch")).collect()}
    late = [reading("A", 40.0, day=dt.date(2024, 2, 1), station_id=1)]
    new = _rows(dt.date(2024, 2, 4), 1, 2, 2)
    add_day_sketches(spark, observations_df(spark, [*late, *new]), _stations(spark), table)
    assert before < {tuple(r) for r in spark.table(table).withColumn("sketch", F.hex("sketch")).collect()}
    _check(rolling_percentiles(spark.table(table)).collect(), [*rows, *new])

import datetime as dt
import math

from daily_rollup.operators.averages import (
    avg_by_station,
    avg_by_station_day,
    filter_day,
    station_day_averages_dedup,
)
from daily_rollup.schema import AVG_COLUMNS, FILE_AVERAGE_SCHEMA, TABLE_AVERAGE_SCHEMA
from tests.builders import observations_df, reading

NAN = float("nan")

# (branch_name, temp readings, expected avg_temp); NULL, NaN, sentinel, case,
# trailing space, duplicate and non-ASCII cases.
CASES = [
    ("a", [1.0, None, 2.0], 1.5),
    ("b", [None, None], None),
    (None, [4.0, 6.0], 5.0),
    ("A", [9.0], 9.0),
    ("a ", [7.0], 7.0),
    ("d", [1.0, 1.0, 4.0], 2.0),
    ("s", [-99.0, 1.0], -49.0),
    ("n", [NAN, 1.0], NAN),
    ("서울", [-3.0, -2.0], -2.5),
]


def _rows():
    rows, i = [], 0
    for name, temps, _ in CASES:
        for t in temps:
            i += 1
            rows.append(reading(name, t, obs_id=i, humidity=50 + i))
    return rows


def test_hand_computed_means(spark):
    obs = observations_df(spark, _rows())
    got = {r["branch_name"]: r["avg_temp"] for r in avg_by_station(obs).collect()}
    assert len(got) == len(CASES)
    for name, _, expected in CASES:
        value = got[name]
        if expected is None:
            assert value is None
        elif math.isnan(expected):
            assert math.isnan(value)
        else:
            assert value == expected


def test_layouts(spark):
    obs = observations_df(spark, _rows())
    assert avg_by_station(obs).schema == FILE_AVERAGE_SCHEMA
    table = avg_by_station_day(obs)
    assert table.schema.fieldNames() == TABLE_AVERAGE_SCHEMA.fieldNames()
    assert table.columns[-3:] == ["year", "month", "day"]
    assert all(dict(table.dtypes)[c] == "double" for c in AVG_COLUMNS)


def test_integer_measures_average_to_double(spark):
    rows = [reading("x", 1.0, obs_id=1, humidity=50), reading("x", 1.0, obs_id=2, humidity=51)]
    r = avg_by_station(observations_df(spark, rows)).first()
    assert r["avg_humidity"] == 50.5


def test_filter_day_keeps_one_day(spark):
    rows = [reading("x", 1.0, day=dt.date(2024, 1, 15)), reading("x", 3.0, day=dt.date(2024, 1, 16))]
    out = avg_by_station_day(filter_day(observations_df(spark, rows), dt.date(2024, 1, 15))).collect()
    assert [(r["day"], r["avg_temp"]) for r in out] == [(15, 1.0)]


def test_dedup_counts_identical_rows_once(spark):
    same = reading("x", 1.0, obs_id=7)
    resent = reading("x", 4.0, obs_id=7, loaded_at=dt.datetime(2024, 1, 16))
    obs = observations_df(spark, [same, same, resent])
    plain = avg_by_station_day(obs).first()["avg_temp"]
    dedup = station_day_averages_dedup(obs).first()["avg_temp"]
    assert plain == 2.0
    assert dedup == 2.5

"""Streaming runs over a folder that receives files: restarts neither lose
nor re-count rows, and each closed day is published once."""

import datetime as dt
import time

import pytest

from daily_rollup.operators.averages import avg_by_station_day
from daily_rollup.operators.sessions import report_sessions
from daily_rollup.schema import OBSERVATION_SCHEMA
from daily_rollup.sources.day_folders import path_exists
from daily_rollup.streaming import rollups
from daily_rollup.streaming.sources import observation_stream
from tests.builders import observations_df, reading
from tests.compare import same_rows

T0 = dt.datetime(2024, 1, 15, 10, 0)


def _drop(spark, rows, folder):
    observations_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_station_day_averages_survive_restart(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/run"
    first = [reading("a", 1.0, obs_id=1), reading("b", 2.0, obs_id=2)]
    second = [reading("a", 5.0, obs_id=3), reading("b", float("nan"), obs_id=4), reading(None, 3.0, obs_id=5)]
    _drop(spark, first, landing)
    rollups.run_station_day_averages(spark, observation_stream(spark, landing), root)
    _drop(spark, second, landing)
    got = rollups.run_station_day_averages(spark, observation_stream(spark, landing), root)
    expected = avg_by_station_day(observations_df(spark, first + second))
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()]) is None


def _days(rows):
    return sorted((r["branch_name"], r["avg_temp"], r["day"]) for r in rows.collect())


def test_closed_days_published_once_and_late_rows_dropped(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/run"
    _drop(spark, [reading("a", 1.0, obs_id=1, loaded_at=dt.datetime(2024, 1, 15, 13))], landing)
    assert _days(rollups.run_closed_day_averages(spark, observation_stream(spark, landing), root)) == []
    # An open day is returned on request and still published, complete, once it closes.
    open_days = rollups.run_closed_day_averages(spark, observation_stream(spark, landing), root, include_open=True)
    assert _days(open_days) == [("a", 1.0, 15)]
    later = [
        reading("a", 3.0, obs_id=2, loaded_at=dt.datetime(2024, 1, 17, 23)),
        # Arrives after the day closed (2024-01-18 00:00): dropped.
        reading("a", 100.0, obs_id=3, loaded_at=dt.datetime(2024, 1, 18, 1)),
        reading("b", 7.0, obs_id=4, day=dt.date(2024, 1, 17), loaded_at=dt.datetime(2024, 1, 18, 2)),
    ]
    _drop(spark, later, landing)
    for _ in range(2):  # a rerun publishes nothing again
        assert _days(rollups.run_closed_day_averages(spark, observation_stream(spark, landing), root)) == [("a", 2.0, 15)]
    both = rollups.run_closed_day_averages(spark, observation_stream(spark, landing), root, include_open=True)
    assert _days(both) == [("a", 2.0, 15), ("b", 7.0, 17)]


@pytest.fixture()
def seoul(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_days_close_at_the_same_time_in_every_time_zone(spark, scratch, seoul):
    landing, root = f"{scratch}/landing", f"{scratch}/run"
    # The day closes at 2024-01-18 00:00; in a session nine hours ahead it is still open at 20:00 before.
    for i, at in enumerate([dt.datetime(2024, 1, 17, 20), dt.datetime(2024, 1, 17, 23)]):
        _drop(spark, [reading("a", 1.0 + 2 * i, obs_id=i, loaded_at=at)], landing)
        assert _days(rollups.run_closed_day_averages(spark, observation_stream(spark, landing), root)) == []
    _drop(spark, [reading("b", 7.0, obs_id=4, day=dt.date(2024, 1, 17), loaded_at=dt.datetime(2024, 1, 18, 2))], landing)
    assert _days(rollups.run_closed_day_averages(spark, observation_stream(spark, landing), root)) == [("a", 2.0, 15)]


def test_on_time_readings_count_across_micro_batches(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/run"
    noon = dt.datetime(2024, 1, 16, 12)
    # The second file ties with the first one's last arrival, the third is a minute older.
    for i, at in enumerate([noon, noon, noon - dt.timedelta(minutes=1)]):
        _drop(spark, [reading("a", float(i), obs_id=i, loaded_at=at)], landing)
    _drop(spark, [reading("z", 1.0, obs_id=9, day=dt.date(2024, 1, 20), loaded_at=dt.datetime(2024, 1, 20, 1))], landing)
    stream = observation_stream(spark, landing, max_files_per_trigger=1)
    assert _days(rollups.run_closed_day_averages(spark, stream, root)) == [("a", 1.0, 15)]


def test_empty_stream_leaves_the_shared_schema_alone(spark, scratch):
    columns = rollups.STATION_DAY_SCHEMA.fieldNames()
    spark.createDataFrame([], OBSERVATION_SCHEMA).write.parquet(f"{scratch}/landing")
    assert _days(rollups.run_closed_day_averages(spark, observation_stream(spark, f"{scratch}/landing"), f"{scratch}/run")) == []
    assert rollups.STATION_DAY_SCHEMA.fieldNames() == columns


def test_first_versions_pass_each_id_once(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/run"
    _drop(spark, [reading("a", 1.0, obs_id=1, loaded_at=T0), reading("a", 1.0, obs_id=1, loaded_at=T0 + dt.timedelta(hours=2))], landing)
    rollups.run_first_versions(spark, observation_stream(spark, landing), root)
    _drop(spark, [reading("a", 9.0, obs_id=1, loaded_at=T0 + dt.timedelta(hours=5)), reading("b", 2.0, obs_id=2)], landing)
    got = rollups.run_first_versions(spark, observation_stream(spark, landing), root)
    assert sorted((r["obs_id"], r["temp"], r["loaded_at"]) for r in got.collect())[0] == (1, 1.0, T0)
    assert got.count() == 2


@pytest.mark.parametrize("files_per_batch", [1, 2, 1000])
@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2)])
def test_first_versions_do_not_depend_on_files_or_batches(spark, scratch, order, files_per_batch):
    landing = f"{scratch}/landing"
    versions = [reading("a", float(i), obs_id=1, loaded_at=T0 + dt.timedelta(hours=i)) for i in range(3)]
    for i in order:
        _drop(spark, [versions[i], reading("b", 5.0, obs_id=10 + i)], landing)
        time.sleep(0.01)  # file times tell the stream their order
    got = rollups.run_first_versions(spark, observation_stream(spark, landing, files_per_batch), f"{scratch}/run")
    assert sorted((r["obs_id"], r["temp"]) for r in got.collect()) == [(1, 0.0), (10, 5.0), (11, 5.0), (12, 5.0)]


def test_sessions_split_only_on_gaps_over_three_hours(spark, scratch):
    times = [T0, T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=6, seconds=1), T0 + dt.timedelta(hours=6, seconds=1)]
    rows = [reading("a", 1.0, obs_id=i, obs_time=t) for i, t in enumerate(times)]
    rows.append(reading("x", 1.0, obs_id=9, station_id=None, obs_time=T0))
    obs = observations_df(spark, rows)
    expected = [(100, T0, T0 + dt.timedelta(hours=3), 2), (100, times[2], times[2], 2)]
    batch = sorted(tuple(r) for r in report_sessions(obs).collect())
    assert batch == expected
    landing = f"{scratch}/landing"
    _drop(spark, rows, landing)
    streamed = rollups.run_report_sessions(spark, observation_stream(spark, landing), f"{scratch}/run")
    assert sorted(tuple(r) for r in streamed.collect()) == expected


def test_sliding_24h_matches_brute_force_across_restarts(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/run"
    times = [T0, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=30)]
    temps = [1.0, 3.0, -99.0, 8.0]
    rows = [reading("a", t, obs_id=i, obs_time=ts) for i, (t, ts) in enumerate(zip(temps, times))]
    _drop(spark, rows[:2], landing)
    rollups.run_sliding_24h_temp(spark, observation_stream(spark, landing), root)
    _drop(spark, rows[2:], landing)
    got = {(r["window_start"], r["mean_temp"], r["readings"]) for r in rollups.run_sliding_24h_temp(spark, observation_stream(spark, landing), root).collect()}
    expected = {}
    for t, ts in zip(temps, times):
        if t == -99.0:
            continue
        hour = ts.replace(minute=0, second=0, microsecond=0)
        for k in range(24):
            expected.setdefault(hour - dt.timedelta(hours=k), []).append(t)
    assert got == {(s, sum(v) / len(v), len(v)) for s, v in expected.items()}


def test_sliding_windows_are_made_once_each(spark):
    """Hours with gaps of every kind give each window once, without grouping 24 copies of each hour."""
    at = [0, 1, 3, 26, 50, 75, 200]
    hours = [(station, T0 + dt.timedelta(hours=h), float(h), 2) for station in (1, 2) for h in at[station - 1 :]]
    made = rollups.sliding_24h_from_hours(spark.createDataFrame(hours, rollups.HOUR_SUMS_SCHEMA))
    sums = {}
    for station, hour, total, n in hours:
        for k in range(24):
            sums.setdefault((station, hour - dt.timedelta(hours=k)), []).append((total, n))
    expected = [(*key, sum(t for t, _ in v) / sum(n for _, n in v), sum(n for _, n in v)) for key, v in sums.items()]
    assert sorted(tuple(r) for r in made.collect()) == sorted(expected)
    assert "Aggregate" not in made._jdf.queryExecution().optimizedPlan().toString()


def test_first_versions_keep_no_readings_in_stream_state(spark, scratch):
    """Re-sends in later micro-batches are held back by what was passed on, not by a copy of every reading in memory."""
    landing, root = f"{scratch}/landing", f"{scratch}/run"
    for hours in (1, 2, 0):
        _drop(spark, [reading("a", float(hours), obs_id=1, loaded_at=T0 + dt.timedelta(hours=hours)), reading("b", 2.0, obs_id=2)], landing)
        got = rollups.run_first_versions(spark, observation_stream(spark, landing), root)
    assert sorted((r["obs_id"], r["temp"]) for r in got.collect()) == [(1, 0.0), (2, 2.0)]
    passed = spark.read.parquet(f"{root}/out").select("batch_id", "obs_id").collect()
    assert sorted(tuple(r) for r in passed) == [(0, 1), (0, 2), (2, 1)]
    assert not path_exists(spark, f"{root}/checkpoint/state")

"""Properties over generated readings: the file and table jobs agree, input
partitioning changes nothing, and publishing twice equals publishing once."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daily_rollup.operators.averages import avg_by_station_day
from daily_rollup.plans import file_job, table_job
from daily_rollup.workspace import fresh_dir, fresh_table_name
from tests.builders import observations_df, reading
from tests.compare import same_rows

names = st.sampled_from(["a", "A", "a ", "b", "서울", None])
temps = st.one_of(st.none(), st.just(-99.0), st.just(float("nan")), st.integers(-40, 40).map(lambda x: x / 4))
days = st.sampled_from([dt.date(2024, 1, 15), dt.date(2024, 1, 16)])
rows_strategy = st.lists(st.tuples(names, temps, days, st.integers(0, 100)), min_size=1, max_size=25)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(items):
    return [reading(n, t, day=d, obs_id=i, humidity=h) for i, (n, t, d, h) in enumerate(items)]


@SETTINGS
@given(rows_strategy)
def test_partitioning_changes_nothing(spark, items):
    obs = observations_df(spark, _rows(items))
    one = [tuple(r) for r in avg_by_station_day(obs.coalesce(1)).collect()]
    many = [tuple(r) for r in avg_by_station_day(obs.repartition(7)).collect()]
    assert same_rows(one, many) is None


@SETTINGS
@given(rows_strategy)
def test_file_and_table_jobs_agree_and_rerun_is_a_no_op(spark, items):
    obs = observations_df(spark, _rows(items))
    root = fresh_dir(spark, "property")
    source, target = f"{root}/source", f"{root}/target"
    file_job.ingest_observations_by_day(obs, source)
    table = fresh_table_name("property")
    day = dt.date(2024, 1, 15)
    if not any(d == day for _, _, d, _ in items):
        return
    assert file_job.publish_day_files(spark, source, target, "20240115")
    assert table_job.publish_day_table(spark, obs, table, "20240115", path=f"{root}/table")
    assert not file_job.publish_day_files(spark, source, target, "20240115")
    assert not table_job.publish_day_table(spark, obs, table, "20240115")
    files = [tuple(r) for r in file_job.read_published_day(spark, target, day).collect()]
    rows = [tuple(r)[:-3] for r in spark.table(table).collect()]
    assert same_rows(files, rows) is None
    assert len(rows) == len({n for n, _, d, _ in items if d == day})
    assert all(isinstance(r[1], float) or r[1] is None or math.isnan(r[1]) for r in rows)

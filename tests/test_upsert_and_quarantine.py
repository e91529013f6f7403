import datetime as dt

from pyspark import TaskContext
from pyspark.sql import functions as F

from daily_rollup.plans import current_readings, quarantine
from daily_rollup.sources.day_folders import present_days
from daily_rollup.workspace import ensure_checkpoint_dir, fresh_table_name
from tests.builders import observations_df, reading

T0 = dt.datetime(2024, 1, 15, 12, 5)


def _rows():
    first = reading("a", 1.0, obs_id=1, loaded_at=T0)
    resent = reading("a", 1.0, obs_id=1, loaded_at=T0 + dt.timedelta(hours=1))
    corrected = reading("a", 2.5, obs_id=1, loaded_at=T0 + dt.timedelta(hours=2))
    other = reading("b", 4.0, obs_id=2, loaded_at=T0)
    moved = reading("c", 5.0, obs_id=3, loaded_at=T0)
    moved_later = reading("c", 6.0, obs_id=3, loaded_at=T0 + dt.timedelta(days=1), day=dt.date(2024, 1, 14))
    return [first, resent, corrected, other, moved, moved_later]


def _state(spark, table):
    return sorted((r["obs_id"], r["temp"], r["day"]) for r in spark.table(table).collect())


def test_upsert_keeps_latest_and_is_idempotent(spark, scratch):
    rows = _rows()
    table = fresh_table_name("current")
    current_readings.upsert_latest(spark, observations_df(spark, rows[:2] + [rows[3], rows[4]]), table, path=scratch)
    current_readings.upsert_latest(spark, observations_df(spark, [rows[2], rows[5]]), table)
    expected = [(1, 2.5, 15), (2, 4.0, 15), (3, 6.0, 14)]
    assert _state(spark, table) == expected
    current_readings.upsert_latest(spark, observations_df(spark, rows), table)
    assert _state(spark, table) == expected
    # An older version applied later never replaces a newer one.
    current_readings.upsert_latest(spark, observations_df(spark, [rows[0]]), table)
    assert _state(spark, table) == expected


def test_quarantine_splits_every_row_once(spark, scratch):
    rows = [
        reading(None, 1.0, obs_id=1),
        reading("a", -99.0, obs_id=2),
        reading("a", 1.0, obs_id=3, humidity=-99),
        reading("a", float("nan"), obs_id=4),
        reading("a", 1.0, obs_id=5),
        reading(None, -99.0, obs_id=6),
    ]
    obs = observations_df(spark, rows)
    quarantine.write_quarantine_split(obs, scratch)
    counts = {r["reason"]: r["rows"] for r in quarantine.reason_counts(spark, scratch).collect()}
    assert counts == {"no_station": 2, "sentinel": 2, "nan": 1, "clean": 1}
    clean = quarantine.read_clean(spark, scratch)
    assert clean.columns == obs.columns
    assert [r["obs_id"] for r in clean.collect()] == [5]
    everything = spark.read.parquet(scratch)
    assert everything.count() == len(rows)
    assert everything.select("obs_id").distinct().count() == len(rows)
    assert everything.where(F.col("reason").isNull()).count() == 0


def test_correction_that_empties_its_old_day_leaves_one_row(spark, scratch):
    table = fresh_table_name("current")
    rows = _rows()
    current_readings.upsert_latest(spark, observations_df(spark, [rows[4]]), table, path=scratch)
    current_readings.upsert_latest(spark, observations_df(spark, [rows[5]]), table)
    assert _state(spark, table) == [(3, 6.0, 14)]


def test_quarantine_writes_rows_without_sorting_them(spark, scratch):
    """The write may hold a file open for every reason, so no task has to sort its readings by reason first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    open_files = F.udf(lambda _: TaskContext.get().getLocalProperty(key))
    obs = observations_df(spark, [reading("a", 1.0)]).withColumn("branch_name", open_files("obs_id"))
    before = spark.conf.get(key)
    quarantine.write_quarantine_split(obs, scratch)
    assert [r["branch_name"] for r in quarantine.read_clean(spark, scratch).collect()] == ["4"]
    assert spark.conf.get(key) == before


def test_upsert_keeps_no_uncompressed_copy_of_the_readings(spark, scratch):
    """Merged rows are stored once as Parquet; an upsert makes no RDD checkpoint, and versions passed over leave no empty day."""
    ensure_checkpoint_dir(spark)
    checkpoints = f"{spark.sparkContext.getCheckpointDir()}/rdd-*"
    table, rows = fresh_table_name("current"), _rows()
    current_readings.upsert_latest(spark, observations_df(spark, [rows[3]]), table, path=scratch)
    before = len(_glob(spark, checkpoints))
    current_readings.upsert_latest(spark, observations_df(spark, [reading("c", 5.0, obs_id=3, day=dt.date(2024, 1, 20), loaded_at=T0), rows[5]]), table)
    assert _state(spark, table) == [(2, 4.0, 15), (3, 6.0, 14)]
    assert len(_glob(spark, checkpoints)) == before
    assert present_days(spark, scratch) == {dt.date(2024, 1, 14), dt.date(2024, 1, 15)}


def _glob(spark, pattern):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []

"""Publication scenarios of the file job on hand-built day folders."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daily_rollup.plans import file_job
from daily_rollup.sources import day_folders
from tests.builders import observations_df, reading

DAY = dt.date(2024, 1, 15)
OTHER = dt.date(2024, 1, 16)


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def _source(spark, root, rows):
    file_job.ingest_observations_by_day(observations_df(spark, rows), root)


def _files(path):
    return sorted(os.listdir(_local(path)))


@pytest.fixture()
def roots(spark, scratch):
    source, target = f"{scratch}/source", f"{scratch}/target"
    rows = [reading("a", 1.0, obs_id=1), reading("a", 3.0, obs_id=2), reading("b", 5.0, obs_id=3)]
    rows += [reading("a", 10.0, obs_id=4, day=OTHER)]
    _source(spark, source, rows)
    return source, target


def test_publishes_uncompressed_parquet_and_marker(spark, roots):
    source, target = roots
    assert file_job.publish_day_files(spark, source, target, "20240115")
    folder = day_folders.day_path(target, DAY)
    assert folder.endswith("year=2024/month=1/day=15")
    names = _files(folder)
    assert "_SUCCESS" in names
    parquet = [n for n in names if n.endswith(".parquet")]
    assert parquet and all(".snappy." not in n for n in parquet)
    got = {r["branch_name"]: r["avg_temp"] for r in file_job.read_published_day(spark, target, DAY).collect()}
    assert got == {"a": 2.0, "b": 5.0}


def test_marker_makes_rerun_skip(spark, roots):
    source, target = roots
    assert file_job.publish_day_files(spark, source, target, "20240115")
    before = {n: os.path.getmtime(os.path.join(_local(day_folders.day_path(target, DAY)), n)) for n in _files(day_folders.day_path(target, DAY))}
    _source(spark, source, [reading("a", 100.0, obs_id=9)])
    assert not file_job.publish_day_files(spark, source, target, "20240115")
    after = {n: os.path.getmtime(os.path.join(_local(day_folders.day_path(target, DAY)), n)) for n in _files(day_folders.day_path(target, DAY))}
    assert before == after


def test_stray_files_without_marker_are_replaced(spark, roots):
    source, target = roots
    folder = _local(day_folders.day_path(target, DAY))
    os.makedirs(folder)
    with open(os.path.join(folder, "part-stray.parquet"), "wb") as fh:
        fh.write(b"not parquet")  # left by an interrupted write, made up for the test
    assert file_job.publish_day_files(spark, source, target, "20240115")
    assert "part-stray.parquet" not in _files(folder)
    assert file_job.read_published_day(spark, target, DAY).count() == 2


def test_other_days_untouched(spark, roots):
    source, target = roots
    assert file_job.publish_day_files(spark, source, target, "20240116")
    other = day_folders.day_path(target, OTHER)
    before = _files(other)
    assert file_job.publish_day_files(spark, source, target, "20240115")
    assert _files(other) == before


def test_missing_input_fails_and_writes_nothing(spark, roots):
    source, target = roots
    with pytest.raises(FileNotFoundError):
        file_job.publish_day_files(spark, source, target, "20240117")
    assert not day_folders.path_exists(spark, day_folders.day_path(target, dt.date(2024, 1, 17)))


def test_invalid_date_fails(spark, roots):
    source, target = roots
    with pytest.raises(ValueError):
        file_job.publish_day_files(spark, source, target, "2024131")


def test_empty_input_seals_the_day(spark, scratch):
    source, target = f"{scratch}/source", f"{scratch}/target"
    empty = observations_df(spark, [reading("a", 1.0)]).where(F.lit(False)).drop("year", "month", "day")
    empty.write.parquet(day_folders.day_path(source, DAY))
    assert file_job.publish_day_files(spark, source, target, "20240115")
    assert day_folders.marker_exists(spark, target, DAY)
    assert file_job.read_published_day(spark, target, DAY).count() == 0
    assert not file_job.publish_day_files(spark, source, target, "20240115")


def test_listing_marks_day_published(spark, roots):
    source, target = roots
    listing = spark.createDataFrame(
        [("file", 2024, 1, 15, True, 1, None)],
        "target string, year int, month int, day int, marker boolean, file_count int, committed_at timestamp_ntz",
    )
    assert not file_job.publish_day_files(spark, source, target, "20240115", listing=listing)


def test_backfill_rejects_skips_publishes_and_resumes(spark, roots):
    source, target = roots
    # Job requests as typed (made up for the test), one invalid.
    requests = spark.createDataFrame(
        [(1, "file", "20240115"), (2, "file", "20240116"), (3, "file", "2024-01-16"), (4, "table", "20240115"),
         (5, "file", "20240117"), (6, "file", None)],
        "request_id long, job string, date_arg string",
    )
    assert file_job.publish_day_files(spark, source, target, "20240115")
    run = file_job.backfill_files(spark, requests, source, target)
    assert run.published == [OTHER]
    assert run.skipped == [DAY]
    assert run.missing == [dt.date(2024, 1, 17)]
    assert sorted(r["request_id"] for r in run.rejected.collect()) == [3, 6]
    assert day_folders.marker_exists(spark, target, OTHER)
    parquet = [n for n in _files(day_folders.day_path(target, OTHER)) if n.endswith(".parquet")]
    assert parquet and all(".snappy." not in n for n in parquet)
    again = file_job.backfill_files(spark, requests, source, target)
    assert again.published == [] and sorted(again.skipped) == [DAY, OTHER]
    out = file_job.read_published_days(spark, target, [DAY, OTHER]).orderBy("day").collect()
    assert sorted((r["branch_name"], r["day"]) for r in out) == [("a", 15), ("a", 16), ("b", 15)]


def test_repair_replaces_half_written_days(spark, roots):
    source, target = roots
    folder = _local(day_folders.day_path(target, DAY))
    os.makedirs(folder)
    with open(os.path.join(folder, "part-stray.parquet"), "wb") as fh:
        fh.write(b"stray")  # made up for the test
    listing = spark.createDataFrame(
        [("file", 2024, 1, 15, False, 1, None), ("file", 2024, 1, 20, False, 1, None)],
        "target string, year int, month int, day int, marker boolean, file_count int, committed_at timestamp_ntz",
    )
    run = file_job.repair_half_written_days(spark, listing, source, target)
    assert run.published == [DAY]
    assert run.missing == [dt.date(2024, 1, 20)]
    assert "part-stray.parquet" not in _files(folder) and "_SUCCESS" in _files(folder)


def test_schema_drift_stops_before_writing(spark, scratch):
    from daily_rollup.operators.quality import SchemaMismatch

    source, target = f"{scratch}/source", f"{scratch}/target"
    drifted = observations_df(spark, [reading("a", 1.0)]).drop("dew_point").withColumn("temp", F.col("temp").cast("string"))
    file_job.ingest_observations_by_day(drifted, source)
    with pytest.raises(SchemaMismatch):
        file_job.publish_day_files(spark, source, target, "20240115")
    assert not day_folders.path_exists(spark, day_folders.day_path(target, DAY))

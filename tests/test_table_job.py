"""Publication scenarios of the table job on hand-built tables."""

import datetime as dt

import pytest

from daily_rollup import jobs
from daily_rollup.functions.dates import days_filter
from daily_rollup.plans import table_job
from daily_rollup.sources.catalog import append_partitioned_table, scan_catalog_table
from daily_rollup.workspace import fresh_table_name
from tests.builders import observations_df, reading

D15, D16, D1 = dt.date(2024, 1, 15), dt.date(2024, 1, 16), dt.date(2024, 1, 1)


@pytest.fixture()
def source(spark):
    rows = [reading("a", 1.0, obs_id=1), reading("b", 3.0, obs_id=2), reading("a", 5.0, obs_id=3, day=D16)]
    rows += [reading("c", 7.0, obs_id=4, day=D1)]
    return observations_df(spark, rows)


@pytest.fixture()
def target(scratch):
    return fresh_table_name("averages"), scratch


def _count(spark, table):
    return spark.table(table).count()


def test_creates_table_and_appends_day(spark, source, target):
    table, path = target
    assert table_job.publish_day_table(spark, source, table, "20240115", path=path)
    rows = spark.table(table).collect()
    assert sorted((r["branch_name"], r["avg_temp"], r["day"]) for r in rows) == [("a", 1.0, 15), ("b", 3.0, 15)]
    assert spark.table(table).columns[-3:] == ["year", "month", "day"]


def test_present_day_is_skipped(spark, source, target):
    table, path = target
    assert table_job.publish_day_table(spark, source, table, "20240115", path=path)
    assert not table_job.publish_day_table(spark, source, table, "20240115", path=path)
    assert _count(spark, table) == 2


def test_other_day_published_without_prefix_match(spark, source, target):
    table, path = target
    assert table_job.publish_day_table(spark, source, table, "20240115", path=path)
    assert table_job.publish_day_table(spark, source, table, "20240101", path=path)
    assert sorted(d for d in table_job._collect_days(table_job.list_day_partitions(spark, table))) == [D1, D15]


def test_day_without_rows_stays_pending(spark, source, target):
    table, path = target
    assert table_job.publish_day_table(spark, source, table, "20240115", path=path)
    table_job.publish_day_table(spark, source, table, "20240120", path=path)
    assert not table_job.table_holds_day(spark, table, dt.date(2024, 1, 20))


def test_backfill_appends_each_day_once(spark, source, target):
    table, path = target
    # Job requests as typed (made up for the test).
    requests = spark.createDataFrame(
        [(1, "table", "20240115"), (2, "table", "20240116"), (3, "table", "20240116"), (4, "table", "20240199"),
         (5, "table", "20240120")],
        "request_id long, job string, date_arg string",
    )
    run = table_job.backfill_table(spark, requests, source, table, path=path)
    assert run.appended == [D15, D16]
    assert [r["request_id"] for r in run.rejected.collect()] == [4]
    first = _count(spark, table)
    rerun = table_job.backfill_table(spark, requests, source, table, path=path)
    assert rerun.appended == [] and _count(spark, table) == first == 3


def test_restate_replaces_only_stale_days(spark, source, target):
    table, path = target
    assert table_job.publish_day_table(spark, source, table, "20240115", path=path)
    assert table_job.publish_day_table(spark, source, table, "20240116", path=path)
    late = reading("a", 11.0, obs_id=9, loaded_at=dt.datetime(2024, 1, 20))
    obs = source.unionByName(observations_df(spark, [late]))
    listing = spark.createDataFrame(
        [("table", 2024, 1, 15, None, 1, dt.datetime(2024, 1, 16)), ("table", 2024, 1, 16, None, 1, dt.datetime(2024, 1, 17))],
        "target string, year int, month int, day int, marker boolean, file_count int, committed_at timestamp_ntz",
    )
    days = table_job.restate_late_days(spark, listing, obs, table, path=path)
    assert days == [D15]
    rows = {(r["branch_name"], r["day"]): r["avg_temp"] for r in spark.table(table).collect()}
    assert rows == {("a", 15): 6.0, ("b", 15): 3.0, ("a", 16): 5.0}
    table_job.restate_late_days(spark, listing, obs, table, path=path)
    assert {(r["branch_name"], r["day"]): r["avg_temp"] for r in spark.table(table).collect()} == rows


def test_schema_drift_stops_before_appending(spark, source, target):
    from pyspark.sql import functions as F

    from daily_rollup.operators.quality import SchemaMismatch

    table, path = target
    with pytest.raises(SchemaMismatch):
        table_job.publish_day_table(spark, source.drop("humidity"), table, "20240115", path=path)
    with pytest.raises(SchemaMismatch):
        table_job.publish_day_table(spark, source.withColumn("rain", F.col("rain").cast("string")), table, "20240115", path=path)
    assert not spark.catalog.tableExists(table)


def test_several_days_prune_the_partitions_of_the_source(spark, source, scratch):
    source.write.partitionBy("year", "month", "day").parquet(f"{scratch}/by-day")
    by_day = spark.read.parquet(f"{scratch}/by-day")
    plan = by_day.where(days_filter([D15, D16]))._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "20240115" in filters and "20240116" in filters
    assert by_day.where(days_filter([D15, D16])).count() == 3


def test_source_is_read_from_a_catalog_table(spark, source, target):
    table, path = target
    name = fresh_table_name("readings")
    source.write.option("path", f"{path}/source").saveAsTable(name)
    assert table_job.publish_day_table(spark, scan_catalog_table(spark, name), table, "20240116", path=f"{path}/target")
    assert _count(spark, table) == 1


def test_restated_days_replace_what_was_published(spark, target):
    table, path = target
    late = dt.datetime(2024, 1, 17)
    obs = observations_df(spark, [
        reading("a", 1.0, obs_id=1, loaded_at=dt.datetime(2024, 1, 15, 13)), reading("a", 3.0, obs_id=2, loaded_at=late),
        reading("b", 5.0, obs_id=3, day=D16, loaded_at=dt.datetime(2024, 1, 16, 13)),
    ])
    listing = spark.createDataFrame(
        [("table", 2024, 1, d, None, 1, dt.datetime(2024, 1, d, 20)) for d in (15, 16)],
        "target string, year int, month int, day int, marker boolean, file_count int, committed_at timestamp_ntz",
    )
    append_partitioned_table(table_job.averages_at_publication(listing, obs), table, path=path)

    def state():
        return sorted((r["branch_name"], r["avg_temp"], r["day"]) for r in spark.table(table).collect())

    assert state() == [("a", 1.0, 15), ("b", 5.0, 16)]
    assert table_job.restate_late_days(spark, listing, obs, table) == [D15]
    assert state() == [("a", 2.0, 15), ("b", 5.0, 16)]


def test_a_source_partitioned_by_day_publishes_its_rows(spark, source, scratch):
    """The source folder may be one file or a folder per day; both publish the same, and no table is left over."""
    for name, keys in (("plain", []), ("by_day", ["year", "month", "day"])):
        source.write.partitionBy(*keys).parquet(f"{scratch}/{name}/observations.parquet")
        spark.createDataFrame([], "target string, year int, month int, day int, marker boolean, file_count int, committed_at timestamp_ntz").write.parquet(f"{scratch}/{name}/published_days.parquet")
        rows = jobs.publish_day_table(spark, f"{scratch}/{name}", "20240115").collect()
        assert sorted((r["branch_name"], r["avg_temp"]) for r in rows) == [("a", 1.0), ("b", 3.0)]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("observations_")]
    assert spark.read.parquet(f"{scratch}/by_day/observations.parquet").count() == 4

"""Physical plans: filters reach the scan, unused columns are pruned, means
shuffle once after a partial aggregate, and no Python runs in the hot path."""

import datetime as dt

from daily_rollup import jobs
from daily_rollup.operators.averages import station_averages_for_day
from daily_rollup.sources.tables import observations


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_day_filter_and_columns_reach_the_scan(spark, sf0001):
    df = station_averages_for_day(observations(spark, sf0001), dt.date(2024, 1, 15))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month), IsNotNull(day), EqualTo(year,2024), EqualTo(month,1), EqualTo(day,15)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "obs_id" not in scan and "loaded_at" not in scan and "station_id" not in scan
    assert "pressure_vaper" in scan


def test_station_day_means_shuffle_once_after_partial_aggregate(spark, sf0001):
    df = jobs.station_day_averages(spark, sf0001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_publication_joins_use_small_sides(spark, sf0001):
    df = jobs.stale_published_days(spark, sf0001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final or "BroadcastExchange" in final


def test_day_filter_prunes_partitions_of_a_day_partitioned_layout(spark, sf0001, scratch):
    from daily_rollup.plans.file_job import ingest_observations_by_day

    ingest_observations_by_day(observations(spark, sf0001), scratch)
    df = station_averages_for_day(spark.read.parquet(scratch), dt.date(2024, 1, 15))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(year" in scan and "(year" in scan and "= 2024)" in scan and "= 15)" in scan
    df.collect()
    files = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in files

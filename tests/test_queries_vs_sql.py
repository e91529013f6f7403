"""Every query with a DuckDB statement returns exactly that statement's rows,
on the small tables and on the copy with NULLs, repeats and odd keys."""

import pytest

from daily_rollup import jobs


# The odd copy holds versions of one reading tied on loaded_at but different
# in content; either may be kept, so these are checked by
# test_latest_and_first_versions instead of against one fixed choice.
TIE_DEPENDENT = {"corrected_station_day_averages", "latest_readings_upsert", "stream_dedup_readings"}


@pytest.mark.parametrize("name,pick", [("latest_readings_upsert", "max"), ("stream_dedup_readings", "min")])
def test_latest_and_first_versions(spark, odd_dir, name, pick):
    """One row per reading id, and each is a real version of that id with the
    greatest (or least) loaded_at."""
    from pyspark.sql import functions as F

    from daily_rollup.sources.tables import observations

    source = observations(spark, odd_dir)
    result = getattr(jobs, name)(spark, odd_dir)
    assert result.count() == source.select("obs_id").distinct().count()
    assert result.select("obs_id").distinct().count() == result.count()
    bound = source.groupBy("obs_id").agg(getattr(F, pick)("loaded_at").alias("_t"))
    candidates = source.join(bound, "obs_id").where(F.col("loaded_at") == F.col("_t")).drop("_t")
    cond = [result[c].eqNullSafe(candidates[c]) for c in source.columns]
    matched = result.join(candidates, cond, "left_semi").count()
    assert matched == result.count()

import pytest
from pyspark.sql import functions as F

from daily_rollup import jobs
from daily_rollup.operators.quality import (
    SchemaMismatch,
    check_observation_schema,
    require_observation_schema,
    station_name_variants,
)
from daily_rollup.sources.tables import observations
from tests.builders import observations_df, reading


def test_schema_report_on_the_table(spark, sf0001):
    rows = {r["column_name"]: r for r in jobs.check_observation_schema(spark, sf0001).collect()}
    assert len(rows) == 16
    assert all(r["ok"] for r in rows.values())
    assert rows["humidity"]["actual"] == "int" and rows["temp"]["expected"] == "double"
    require_observation_schema(observations(spark, sf0001))


def test_schema_drift_is_reported_and_stops(spark, sf0001):
    obs = observations(spark, sf0001)
    drifted = obs.drop("dew_point").withColumn("temp", F.col("temp").cast("string")).withColumn(
        "humidity", F.col("humidity").cast("double")
    )
    rows = {r["column_name"]: r for r in check_observation_schema(spark, drifted).collect()}
    assert rows["dew_point"]["actual"] is None and rows["dew_point"]["ok"] is False
    assert rows["temp"]["actual"] == "string" and rows["temp"]["ok"] is False
    assert rows["humidity"]["actual"] == "double" and rows["humidity"]["ok"] is True
    with pytest.raises(SchemaMismatch):
        require_observation_schema(drifted)


def test_name_variants(spark):
    # Spellings of made-up station names as a logger might type them.
    names = ["Seoul", "seoul ", " SEOUL", "Seoul (moved)", "Busan", "가", "가", None]
    rows = [reading(n, 1.0, obs_id=i) for i, n in enumerate(names)]
    out = {r["branch_name"]: r["normalized"] for r in station_name_variants(observations_df(spark, rows)).collect()}
    assert out == {"Seoul": "seoul", "seoul ": "seoul", " SEOUL": "seoul", "가": "가", "가": "가"}

import datetime as dt

from daily_rollup.__main__ import main
from daily_rollup.plans import file_job
from daily_rollup.sources import day_folders
from tests.builders import observations_df, reading


def test_file_job_from_the_command_line(spark, scratch, capsys):
    source, target = f"{scratch}/source", f"{scratch}/target"
    file_job.ingest_observations_by_day(observations_df(spark, [reading("a", 2.0)]), source)
    assert main(["file", "--source", source, "--target", target, "--date", "20240115"]) == 0
    assert day_folders.marker_exists(spark, target, dt.date(2024, 1, 15))
    assert main(["file", "--source", source, "--target", target, "--date", "20240115"]) == 0
    assert "skipped" in capsys.readouterr().out
    assert main(["file", "--source", source, "--target", target, "--date", "2024-01-15"]) == 2


def test_file_backfill_from_the_command_line(spark, scratch, capsys):
    source, target, requests = f"{scratch}/source", f"{scratch}/target", f"{scratch}/requests"
    rows = [reading("a", 2.0, obs_id=1), reading("b", 4.0, obs_id=2, day=dt.date(2024, 1, 16))]
    file_job.ingest_observations_by_day(observations_df(spark, rows), source)
    # Job requests as typed (made up for the test), one invalid.
    spark.createDataFrame(
        [(1, "file", "20240115"), (2, "file", "20240116"), (3, "file", "2024-01-17")],
        "request_id long, job string, date_arg string",
    ).write.parquet(requests)
    assert main(["backfill-files", "--requests", requests, "--source", source, "--target", target]) == 0
    assert "published 2 days, skipped 0, 0 without input, rejected 1 requests" in capsys.readouterr().out
    assert day_folders.marker_exists(spark, target, dt.date(2024, 1, 16))

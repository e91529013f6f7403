"""One entry point per named query: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as
``<name>.parquet`` (``observations``, ``stations``, ``date_requests``,
``published_days``). Jobs that publish write to fresh folders and tables
under the session's shared checkpoint folder, and return what they read back
from their destination, so the result shows what was actually written.
Parameterised queries take their parameter as a keyword with a default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.functions.dates import day_filter, days_filter, parse_date_arg_py, wall_clock
from daily_rollup.operators import (
    approx,
    arrivals,
    averages,
    climate,
    corrections,
    network,
    publication,
    quality,
    sessions,
    storms,
    temperature_map,
    views,
    yearbook,
)
from daily_rollup.plans import current_readings, file_job, forecast, quarantine, replay, table_job, temperature_percentiles
from daily_rollup.schema import FILE_AVERAGE_SCHEMA, STATION, TABLE_AVERAGE_SCHEMA, TARGET_FILE
from daily_rollup.sources import day_folders, tables
from daily_rollup.sources.catalog import append_partitioned_table, folder_as_table
from daily_rollup.streaming import missed, rollups
from daily_rollup.streaming.sources import file_as_stream_path, observation_stream
from daily_rollup.workspace import fresh_dir, fresh_table_name

# Day used by the single-day queries when none is given.
DEFAULT_DAY = dt.date(2024, 1, 15)
# Date argument of the publishing jobs when none is given: a day that both targets lack.
DEFAULT_DATE_ARG = "20240211"
# Files that a stream takes into one micro-batch.
FILES_PER_TRIGGER = 1000
# First day that the temperature forecast is made for; it is learned from the days before.
FORECAST_START = dt.date(2024, 10, 1)
# Calendar year covered by the register-based and status reports.
REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2024, 12, 31)


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observations table of ``data_dir``."""
    return tables.observations(spark, data_dir)


# --- averages -------------------------------------------------------------


def station_averages_for_day(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Per-station means of one producer day, as the file job computes them (13 columns)."""
    return averages.station_averages_for_day(_obs(spark, data_dir), day)


def station_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station, per-day means over all readings, as the table job publishes them (16 columns)."""
    return averages.avg_by_station_day(_obs(spark, data_dir))


def preview_day_averages(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY, n: int = 20) -> DataFrame:
    """The first ``n`` station means of a day by name, NULL first."""
    return views.preview_rows(averages.station_averages_for_day(_obs(spark, data_dir), day), n, [STATION])


def station_id_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day means keyed by station number, so that name spellings cannot split a station."""
    return averages.station_id_day_averages(_obs(spark, data_dir))


def station_month_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station monthly means with reading counts."""
    return averages.station_month_averages(_obs(spark, data_dir))


def station_week_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station means by ISO-8601 week of the producer day."""
    return averages.station_week_averages(_obs(spark, data_dir))


def station_obs_date_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station means by calendar date of the reading time."""
    return averages.station_obs_date_averages(_obs(spark, data_dir))


def daily_all_station_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide means per producer day; busy stations weigh more."""
    return averages.daily_all_station_averages(_obs(spark, data_dir))


def province_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means per forecast region and day over readings of registered stations."""
    return averages.province_day_averages(_obs(spark, data_dir), tables.stations(spark, data_dir))


def station_day_averages_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day means counting identical repeated rows once."""
    return averages.station_day_averages_dedup(_obs(spark, data_dir))


def corrected_station_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day means over the latest version of each reading."""
    return averages.corrected_station_day_averages(_obs(spark, data_dir))


def day_station_averages(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """The table job's 16 columns for one day: what it appends for that day."""
    return averages.avg_by_station_day(averages.filter_day(_obs(spark, data_dir), day))


def day_station_averages_sql(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """The same result through SQL over a session view, with the day bound as parameters."""
    query = (
        "SELECT branch_name, "
        "AVG(temp) AS avg_temp, AVG(rain) AS avg_rain, AVG(snow) AS avg_snow, "
        "AVG(cloud_cover_total) AS avg_cloud_cover_total, AVG(cloud_cover_lowmiddle) AS avg_cloud_cover_lowmiddle, "
        "AVG(cloud_lowest) AS avg_cloud_lowest, AVG(humidity) AS avg_humidity, AVG(wind_speed) AS avg_wind_speed, "
        "AVG(pressure_local) AS avg_pressure_local, AVG(pressure_sea) AS avg_pressure_sea, "
        "AVG(pressure_vaper) AS avg_pressure_vaper, AVG(dew_point) AS avg_dew_point, year, month, day "
        "FROM observations_view WHERE year = :y AND month = :m AND day = :d "
        "GROUP BY branch_name, year, month, day"
    )
    args = {"y": day.year, "m": day.month, "d": day.day}
    return views.sql_over_view(_obs(spark, data_dir), "observations_view", query, args)


# --- climatology ----------------------------------------------------------


def station_day_temp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and mean clean temperature per station and day."""
    return climate.station_day_temp_range(_obs(spark, data_dir))


def hottest_station_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station(s) with the highest clean daily mean of each day."""
    return climate.hottest_station_per_day(_obs(spark, data_dir))


def station_temp_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling mean of clean daily means per station."""
    return climate.station_temp_rolling_7day(_obs(spark, data_dir))


def station_temp_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the clean daily mean from the previous calendar day."""
    return climate.station_temp_day_change(_obs(spark, data_dir))


def top_rain_stations_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five wettest stations of each month (ties share a rank)."""
    return climate.top_rain_stations_per_month(_obs(spark, data_dir))


def heat_wave_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least three consecutive days with a clean daily mean of 25 or more."""
    return climate.heat_wave_runs(_obs(spark, data_dir))


def frost_days_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per station and month whose lowest clean temperature was below freezing."""
    return climate.frost_days_per_month(_obs(spark, data_dir))


def heating_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly heating degree days (base 18) from clean daily means."""
    return climate.heating_degree_days(_obs(spark, data_dir))


def station_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean temperature by hour of day per station."""
    return climate.station_hour_profile(_obs(spark, data_dir))


def daily_temp_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily mean against the station's monthly mean of daily means."""
    return climate.daily_temp_anomaly(_obs(spark, data_dir))


def monthly_station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly strongest wind, heaviest rain and lowest sea-level pressure per station."""
    return climate.monthly_station_extremes(_obs(spark, data_dir))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures per station, province and network, by month and by year."""
    return yearbook.regional_rollup(_obs(spark, data_dir), tables.stations(spark, data_dir))


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hour change of the sea-level pressure at every reading."""
    return storms.pressure_tendency(_obs(spark, data_dir))


def peak_rain_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest rainfall per station within 1, 3, 6, 12 and 24 hours."""
    return storms.peak_rain_by_duration(_obs(spark, data_dir))


def daily_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperatures on a regular grid, interpolated from the nearest stations."""
    return temperature_map.daily_temperature_map(_obs(spark, data_dir), tables.stations(spark, data_dir))


def rolling_temp_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature percentiles per province over the last 30 days, from one stored sketch per day."""
    table = fresh_table_name("temperature_sketches")
    temperature_percentiles.add_day_sketches(spark, _obs(spark, data_dir), tables.stations(spark, data_dir), table, path=fresh_dir(spark, table))
    return temperature_percentiles.rolling_percentiles(spark.table(table))


def forecast_next_day_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station temperatures forecast one day ahead by a stored model, beside the guess that nothing changes."""
    model = fresh_dir(spark, "temperature-forecast")
    forecast.learn_forecast(_obs(spark, data_dir), FORECAST_START, model)
    return forecast.forecast_next_day_temp(_obs(spark, data_dir), model, FORECAST_START)


# --- stations beside their province ---------------------------------------


def complete_station_hour_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperatures of every registered station, silent hours estimated from its province."""
    return network.complete_station_hour_temps(_obs(spark, data_dir), tables.stations(spark, data_dir), REPORT_START, REPORT_END)


def sensor_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the most likely shift of its temperatures against its province."""
    return network.sensor_shifts(_obs(spark, data_dir), tables.stations(spark, data_dir))


def overlapping_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and day, how many stations were silent at once, and when."""
    return network.overlapping_outages(_obs(spark, data_dir), tables.stations(spark, data_dir))


# --- approximate statistics -----------------------------------------------


def approx_distinct_stations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and approximate distinct reporting stations per day."""
    return approx.approx_distinct_stations_per_day(_obs(spark, data_dir))


def approx_monthly_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of clean temperatures per month."""
    return approx.approx_monthly_temp_quantiles(_obs(spark, data_dir))


def approx_station_month_median_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly median of clean temperatures per station."""
    return approx.approx_station_month_median_temp(_obs(spark, data_dir))


# --- input quality --------------------------------------------------------


def check_observation_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the readings carry the columns and types the averaging jobs need."""
    return quality.check_observation_schema(spark, _obs(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once as identical copies."""
    return quality.duplicate_readings(_obs(spark, data_dir))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names that differ only by white space, case or Unicode form."""
    return quality.station_name_variants(_obs(spark, data_dir))


def unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids that send readings but are missing from the register."""
    return quality.unknown_stations(_obs(spark, data_dir), tables.stations(spark, data_dir))


def shared_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows whose name another station id also carries."""
    return quality.shared_station_names(tables.stations(spark, data_dir))


def partition_day_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose producer day differs from the date of their time."""
    return quality.partition_day_mismatch(_obs(spark, data_dir))


def measure_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of missing values per measure."""
    return quality.measure_null_rates(_obs(spark, data_dir))


def station_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and non-NULL values per measure, per station and day."""
    return quality.station_day_coverage(_obs(spark, data_dir))


def missing_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating days of the report year on which a registered station sent nothing."""
    return quality.missing_station_days(_obs(spark, data_dir), tables.stations(spark, data_dir), REPORT_START, REPORT_END)


def station_hour_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of operating clock hours with a reading, per station and month."""
    return quality.station_hour_availability(
        _obs(spark, data_dir), tables.stations(spark, data_dir), REPORT_START, REPORT_END
    )


def station_report_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting sessions per station, split by silences over three hours (batch)."""
    return sessions.report_sessions(_obs(spark, data_dir))


def reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measures changed between deliveries of a reading, from what to what."""
    return corrections.reading_corrections(_obs(spark, data_dir))


# --- publication state ----------------------------------------------------


def list_published_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days each target holds (file days only with their marker)."""
    return publication.list_published_days(tables.published_days(spark, data_dir))


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested valid days that each target still lacks."""
    return publication.pending_requested_days(tables.date_requests(spark, data_dir), tables.published_days(spark, data_dir))


def validate_date_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date argument, how often it was given, and its parsed day."""
    return publication.validate_date_arguments(tables.date_requests(spark, data_dir))


def plan_date_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: valid or not, its day, and whether to publish, skip or reject."""
    return publication.plan_date_requests(tables.date_requests(spark, data_dir), tables.published_days(spark, data_dir))


def target_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that exactly one of the two targets holds."""
    return publication.target_divergence(tables.published_days(spark, data_dir))


def stale_published_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published days that received readings after they were committed."""
    return publication.stale_published_days(tables.published_days(spark, data_dir), _obs(spark, data_dir))


def published_average_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far readings that came after publication would move the published averages."""
    return corrections.published_average_drift(tables.published_days(spark, data_dir), _obs(spark, data_dir))


def publication_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the report year: readings, requests and the state of both targets."""
    return publication.publication_status_by_day(
        spark,
        _obs(spark, data_dir),
        tables.date_requests(spark, data_dir),
        tables.published_days(spark, data_dir),
        REPORT_START,
        REPORT_END,
    )


def station_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month, the longest silence between readings."""
    return sessions.longest_gaps(_obs(spark, data_dir))


def station_day_averages_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day means without sentinels and NaN beside the plain ones."""
    return averages.station_day_averages_clean(_obs(spark, data_dir))


def station_rename_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, when each spelling of its name was in use."""
    return quality.station_rename_timeline(_obs(spark, data_dir))


# --- arrival of readings --------------------------------------------------


def day_arrival_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """When 50, 90, 99 and 100 per cent of each day's readings had arrived."""
    return arrivals.day_arrival_progress(_obs(spark, data_dir))


def reading_before_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request, the newest reading of its day that had arrived by then."""
    return arrivals.reading_before_request(tables.date_requests(spark, data_dir), _obs(spark, data_dir))


# --- publishing jobs ------------------------------------------------------


def ingest_observations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lays the readings out as day folders and counts the rows written per day."""
    root = fresh_dir(spark, "observations-by-day")
    file_job.ingest_observations_by_day(_obs(spark, data_dir), root)
    return spark.read.parquet(root).groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


def read_day_observations(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """One day's raw readings read from its day folder (laid out first)."""
    root = fresh_dir(spark, "observations-by-day")
    file_job.ingest_observations_by_day(_obs(spark, data_dir).where(day_filter(day)), root)
    path = day_folders.day_path(root, day)
    if not day_folders.path_exists(spark, path):
        raise FileNotFoundError(f"no readings for {day.isoformat()}: {path}")
    return day_folders.scan_day_parquet(spark, root, day)


def publish_day_files(spark: SparkSession, data_dir: str, date_arg: str = DEFAULT_DATE_ARG) -> DataFrame:
    """Publishes one day to a fresh file target, treating ``published_days`` as
    the target's existing listing, and returns the rows written (none when
    the day is skipped)."""
    day = parse_date_arg_py(date_arg)
    listing = tables.published_days(spark, data_dir)
    if file_job.listed_as_published(listing, TARGET_FILE, day):
        return spark.createDataFrame([], FILE_AVERAGE_SCHEMA)
    root = fresh_dir(spark, "publish-day-files")
    source_root, target_root = f"{root}/source", f"{root}/target"
    file_job.ingest_observations_by_day(_obs(spark, data_dir).where(day_filter(day)), source_root)
    if file_job.publish_day_files(spark, source_root, target_root, date_arg, listing=listing):
        return file_job.read_published_day(spark, target_root, day)
    return spark.createDataFrame([], FILE_AVERAGE_SCHEMA)


def _days_of(obs: DataFrame, days: DataFrame) -> DataFrame:
    """Readings of the given days only; the day list has at most one entry per calendar day."""
    return obs.where(days_filter([dt.date(*row) for row in days.select("year", "month", "day").distinct().collect()]))


def backfill_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lays out the readings of the requested days that are still pending as day
    folders, then runs the file backfill into a fresh target with
    ``published_days`` as its listing. Rejected requests and days without
    readings are reported in the log."""
    root = fresh_dir(spark, "backfill-files")
    source_root, target_root = f"{root}/source", f"{root}/target"
    requests = tables.date_requests(spark, data_dir)
    listing = tables.published_days(spark, data_dir)
    pending = publication.pending_requested_days(requests, listing).where(F.col("job") == TARGET_FILE)
    file_job.ingest_observations_by_day(_days_of(_obs(spark, data_dir), pending), source_root)
    run = file_job.backfill_files(
        spark,
        requests,
        source_root,
        target_root,
        listing=listing,
    )
    file_job.log_report(run)
    return file_job.read_published_days(spark, target_root, run.published)


def repair_half_written_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lays out the readings of the half-written days as day folders, then
    republishes those days into a fresh target."""
    root = fresh_dir(spark, "repair-files")
    source_root, target_root = f"{root}/source", f"{root}/target"
    listing = tables.published_days(spark, data_dir)
    file_job.ingest_observations_by_day(_days_of(_obs(spark, data_dir), publication.half_written_days(listing)), source_root)
    run = file_job.repair_half_written_days(spark, listing, source_root, target_root)
    return file_job.read_published_days(spark, target_root, run.published)


def publish_day_table(spark: SparkSession, data_dir: str, date_arg: str = DEFAULT_DATE_ARG) -> DataFrame:
    """Runs the table job for one date argument into a fresh table, treating ``published_days`` as the listing; returns the rows appended."""
    day = parse_date_arg_py(date_arg)
    table = fresh_table_name("station_day_averages")
    path = fresh_dir(spark, table)
    listing = tables.published_days(spark, data_dir)
    readings = tables.table_path(data_dir, tables.OBSERVATIONS)
    with folder_as_table(spark, readings, fresh_table_name("observations")) as source:
        if table_job.publish_day_table(spark, source, table, date_arg, listing=listing, path=path):
            return table_job.read_table_days(spark, table, [day])
    return spark.createDataFrame([], TABLE_AVERAGE_SCHEMA)


def backfill_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the table job for every valid requested date in one append; returns the rows appended."""
    table = fresh_table_name("station_day_averages")
    path = fresh_dir(spark, table)
    run = table_job.backfill_table(
        spark,
        tables.date_requests(spark, data_dir),
        _obs(spark, data_dir),
        table,
        listing=tables.published_days(spark, data_dir),
        path=path,
    )
    return table_job.read_table_days(spark, table, run.appended)


def replay_table_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays all requests of the table job into a fresh table and returns it; rejected arguments are logged."""
    table = fresh_table_name("station_day_averages")
    path = fresh_dir(spark, table)
    readings = tables.table_path(data_dir, tables.OBSERVATIONS)
    with folder_as_table(spark, readings, fresh_table_name("observations")) as source:
        rejected = replay.replay_table_requests(spark, tables.date_requests(spark, data_dir), source, table, path=path)
    file_job.log_rejected(rejected)
    return spark.table(table).select(*TABLE_AVERAGE_SCHEMA.fieldNames(), "published_at")


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the table days that received late readings; returns the replacement rows.

    The table first gets the published days as they stood at publication: averages
    over the readings that had arrived by then."""
    table = fresh_table_name("station_day_averages")
    path = fresh_dir(spark, table)
    listing = tables.published_days(spark, data_dir)
    append_partitioned_table(table_job.averages_at_publication(listing, _obs(spark, data_dir)), table, path=path)
    days = table_job.restate_late_days(spark, listing, _obs(spark, data_dir), table, path=path)
    return table_job.read_table_days(spark, table, days)


def latest_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the current-readings table keyed by reading id in two deliveries, the
    earlier arrivals first, and returns it."""
    table = fresh_table_name("current_readings")
    path = fresh_dir(spark, table)
    obs = _obs(spark, data_dir)
    first, last = obs.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is not None:
        middle = wall_clock(first + (last - first) / 2)
        current_readings.upsert_latest(spark, obs.where(F.col("loaded_at") <= middle), table, path=path)
        obs = obs.where(F.col("loaded_at") > middle)
    current_readings.upsert_latest(spark, obs, table, path=path)
    return spark.table(table).select(*tables.observations(spark, data_dir).columns)


def quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes readings split by quarantine reason and counts rows per reason."""
    root = fresh_dir(spark, "quarantine")
    quarantine.write_quarantine_split(_obs(spark, data_dir), root)
    return quarantine.reason_counts(spark, root)


# --- streaming ------------------------------------------------------------


def _stream_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """A table as a stream's input: a folder of files as it is, a single file through a one-file pattern."""
    path = tables.table_path(data_dir, table)
    return path if day_folders.is_directory(spark, path) else file_as_stream_path(path)


def _stream(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The observations table as a stream. A run takes several micro-batches over many
    files, so a stopped one resumes part-way."""
    return observation_stream(spark, _stream_path(spark, data_dir, tables.OBSERVATIONS), files_per_trigger)


def stream_station_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day means kept current by a stream over the readings."""
    return rollups.run_station_day_averages(spark, _stream(spark, data_dir), fresh_dir(spark, "stream-station-day"))


def stream_closed_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day means published once, 48 hours after each day ends, by a stream;
    days still open when the input ends are added as they stand."""
    return rollups.run_closed_day_averages(
        spark, _stream(spark, data_dir), fresh_dir(spark, "stream-closed-days"), include_open=True
    )


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, readings that arrive after the day closed, counted by a stream."""
    return rollups.run_late_readings(spark, _stream(spark, data_dir), fresh_dir(spark, "stream-late"))


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first version of each reading id, passed on once by a stream."""
    return rollups.run_first_versions(spark, _stream(spark, data_dir), fresh_dir(spark, "stream-dedup"))


def stream_missed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request, readings of its day that arrive in the ten days after it, from two streams read together."""
    requests = spark.readStream.schema(missed.REQUEST_SCHEMA).parquet(_stream_path(spark, data_dir, tables.DATE_REQUESTS))
    return missed.run_missed_readings(spark, requests, _stream(spark, data_dir), fresh_dir(spark, "stream-missed"))


def stream_hourly_station_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour window means per station, kept by a stream."""
    return rollups.run_hourly_station_averages(spark, _stream(spark, data_dir), fresh_dir(spark, "stream-hourly"))


def stream_sliding_24h_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 24-hour clean-temperature means per station, advancing hourly."""
    return rollups.run_sliding_24h_temp(spark, _stream(spark, data_dir), fresh_dir(spark, "stream-sliding"))


def stream_station_report_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting sessions per station, kept by a stream from hourly summaries."""
    return rollups.run_report_sessions(spark, _stream(spark, data_dir), fresh_dir(spark, "stream-sessions"))

"""The file job: per-station averages of one day, published to the day's folder.

Layout (both trees use unpadded ``year=Y/month=M/day=D`` folders):

* source tree: one folder of raw readings per producer day
  (see :func:`ingest_observations_by_day`);
* target tree: one folder of 13-column averages per published day, holding
  uncompressed Parquet and a ``_SUCCESS`` marker once complete.

The first publication of a day wins: a day whose marker exists is skipped, so
late or corrected input never changes it. A folder without a marker is an
interrupted write and is replaced whole.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.functions.dates import parse_date_arg_py
from daily_rollup.operators.averages import avg_by_station, avg_by_station_day, project_averages
from daily_rollup.operators.publication import half_written_days, list_published_days, requested_days
from daily_rollup.operators.quality import require_observation_schema
from daily_rollup.schema import DAY_KEYS, FILE_AVERAGE_SCHEMA, TABLE_AVERAGE_SCHEMA, TARGET_FILE
from daily_rollup.sources import day_folders

KEYS = list(DAY_KEYS)
LOG = logging.getLogger(__name__)
#: Rejected arguments that a run's log names, the most frequent first.
REPORTED_ARGUMENTS = 100


def ingest_observations_by_day(obs: DataFrame, root: str) -> None:
    """Writes raw readings as one folder per producer day, all other columns
    unchanged and no row dropped. Only the days present in ``obs`` are
    replaced. The ``rebalance`` hint lets adaptive execution split a day that
    holds many rows over several tasks instead of one."""
    (
        obs.hint("rebalance", *KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*KEYS)
        .parquet(root)
    )


def listed_as_published(listing: DataFrame | None, target: str, day: dt.date) -> bool:
    """True when a destination listing says ``day`` is published for ``target``."""
    if listing is None:
        return False
    hit = list_published_days(listing).where(
        (F.col("target") == target) & (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)
    )
    return bool(hit.limit(1).count())


def publish_day_files(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    date_arg: str,
    listing: DataFrame | None = None,
    file_name: str | None = None,
    compression: str = "none",
) -> bool:
    """Publishes one day; returns ``False`` when the day was already published.

    Raises ``ValueError`` for an invalid date argument,
    ``FileNotFoundError`` when the day's input folder is missing and
    ``SchemaMismatch`` when its files lack a needed column or type; in each
    case nothing is written. ``listing`` optionally adds days known to be
    published (for example from a storage inventory) to the markers found in
    ``target_root``.
    """
    day = parse_date_arg_py(date_arg)
    if day_folders.marker_exists(spark, target_root, day) or listed_as_published(listing, TARGET_FILE, day):
        return False
    src_path = day_folders.day_path(source_root, day)
    if file_name:
        src_path = f"{src_path}/{file_name}"
    if not day_folders.path_exists(spark, src_path):
        raise FileNotFoundError(f"input for {day.isoformat()} is missing: {src_path}")
    src = day_folders.scan_day_parquet(spark, source_root, day, file_name)
    require_observation_schema(src, with_day=False)
    averages = project_averages(avg_by_station(src), with_day=False)
    day_folders.write_day_parquet(averages, target_root, day, compression)
    return True


def read_published_day(spark: SparkSession, target_root: str, day: dt.date) -> DataFrame:
    return spark.read.schema(FILE_AVERAGE_SCHEMA).parquet(day_folders.day_path(target_root, day))


@dataclass
class FilesRun:
    """Outcome of publishing several days to the file target."""

    published: list[dt.date] = field(default_factory=list)
    skipped: list[dt.date] = field(default_factory=list)
    missing: list[dt.date] = field(default_factory=list)
    rejected: DataFrame | None = None


def publish_days_files(
    spark: SparkSession, days: list[dt.date], source_root: str, target_root: str, compression: str = "none"
) -> FilesRun:
    """Publishes many days in one Spark job.

    Days with a marker are skipped (one glob listing finds every marker). The
    remaining days' input folders are read together (only those folders),
    averaged in one aggregation and written
    with dynamic partition overwrite, which replaces exactly the written
    days' folders. Markers follow once the write has committed, so a stop at
    any point leaves unmarked days that the next run redoes. Days without
    input are reported and their folders left as they are.
    """
    run = FilesRun()
    wanted = sorted(set(days))
    marked = day_folders.marked_days(spark, target_root) if wanted else set()
    run.skipped = [d for d in wanted if d in marked]
    todo = [d for d in wanted if d not in marked]
    available = day_folders.present_days(spark, source_root) if todo else set()
    present = [d for d in todo if d in available]
    if present:
        src = day_folders.scan_days_parquet(spark, source_root, present)
        require_observation_schema(src)
        # Days with at least one reading: only the partition columns are
        # selected, so this reads no measure column.
        written = set(_collect_days(src.select(*KEYS)))
        if written:
            day_folders.write_days_parquet(avg_by_station_day(src), target_root, compression)
            day_folders.write_markers(spark, target_root, sorted(written))
        run.published = sorted(written)
    run.missing = [d for d in todo if d not in set(run.published)]
    return run


def read_published_days(spark: SparkSession, target_root: str, days: list[dt.date]) -> DataFrame:
    """The published averages of ``days`` with ``year, month, day`` last."""
    if not days:
        return spark.createDataFrame([], TABLE_AVERAGE_SCHEMA)
    paths = [day_folders.day_path(target_root, d) for d in days]
    df = spark.read.option("basePath", target_root).schema(TABLE_AVERAGE_SCHEMA).parquet(*paths)
    return df.select(*TABLE_AVERAGE_SCHEMA.fieldNames())


def _collect_days(df: DataFrame) -> list[dt.date]:
    return [dt.date(r["year"], r["month"], r["day"]) for r in df.select(*KEYS).distinct().collect()]


def backfill_files(
    spark: SparkSession,
    requests: DataFrame,
    source_root: str,
    target_root: str,
    listing: DataFrame | None = None,
    compression: str = "none",
) -> FilesRun:
    """Runs the file job for every distinct valid date requested for it.

    Invalid or NULL arguments are rejected and reported (``run.rejected``),
    never fatal. Days already published (by marker, or by ``listing``) are
    skipped; the others are published together by :func:`publish_days_files`.
    The day list has at most one entry per calendar day, so it is collected.
    """
    parsed = requested_days(requests.where(F.col("job") == TARGET_FILE))
    wanted = _collect_days(parsed.where("valid"))
    listed = []
    if listing is not None:
        listed = _collect_days(list_published_days(listing).where(F.col("target") == TARGET_FILE))
    listed_set = set(listed)
    run = publish_days_files(spark, [d for d in wanted if d not in listed_set], source_root, target_root, compression)
    run.skipped = sorted(set(run.skipped) | (set(wanted) & listed_set))
    run.rejected = parsed.where(~F.col("valid")).select("request_id", "date_arg")
    return run


def log_report(run: FilesRun) -> None:
    """Names the days without input and the requests that were rejected, per distinct argument."""
    if run.missing:
        LOG.warning("no input for %s", ", ".join(d.isoformat() for d in run.missing))
    if run.rejected is not None:
        log_rejected(run.rejected)


def log_rejected(rejected: DataFrame) -> None:
    arguments = rejected.groupBy("date_arg").agg(F.count("*").alias("requests")).orderBy(F.desc("requests"), "date_arg")
    for row in arguments.limit(REPORTED_ARGUMENTS).collect():
        LOG.warning("rejected date argument %r in %d requests", row["date_arg"], row["requests"])


def repair_half_written_days(
    spark: SparkSession, listing: DataFrame, source_root: str, target_root: str, compression: str = "none"
) -> FilesRun:
    """Republishes file days that a listing shows with files but no marker.

    Each such day's folder is replaced whole by fresh averages and a marker;
    a day without input is reported and keeps its files.
    """
    days = _collect_days(half_written_days(listing))
    return publish_days_files(spark, days, source_root, target_root, compression)

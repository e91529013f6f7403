"""Temperature climatology from clean readings.

A valid temperature is non-NULL, not NaN and not the -99 sentinel. The clean
daily mean of a station is the mean of its valid temperatures on a producer
day. Everything below starts from that per-station-day table, which is tiny
next to the readings (one row per station and day), so the window functions
that follow sort at most a few hundred rows per station and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daily_rollup.functions.dates import day_date
from daily_rollup.functions.measures import clean, valid_temp
from daily_rollup.schema import DAY_KEYS, STATION

KEYS = list(DAY_KEYS)

# Clean daily mean at or above which a day counts as hot.
HOT_DAY_MEAN = 25.0
# Shortest run of consecutive hot days reported as a heat wave.
HEAT_WAVE_MIN_DAYS = 3
# Base temperature of heating degree days.
HDD_BASE = 18.0


def valid_temperatures(obs: DataFrame) -> DataFrame:
    """Named readings with a valid temperature (filters reach the Parquet scan)."""
    return obs.where(F.col(STATION).isNotNull() & valid_temp())


def station_day_temp_range(obs: DataFrame) -> DataFrame:
    """Per named station and producer day with a valid temperature: lowest,
    highest and mean valid temperature and how many there were."""
    return (
        valid_temperatures(obs)
        .groupBy(STATION, *KEYS)
        .agg(
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.avg("temp").alias("mean_temp"),
            F.count(F.lit(1)).alias("valid_readings"),
        )
    )


def clean_daily_means(obs: DataFrame) -> DataFrame:
    """``branch_name, year, month, day, date, mean_temp`` per named station-day
    that has a valid temperature."""
    means = valid_temperatures(obs).groupBy(STATION, *KEYS).agg(F.avg("temp").alias("mean_temp"))
    return means.withColumn("date", day_date())


def hottest_station_per_day(obs: DataFrame) -> DataFrame:
    """The station(s) with the highest clean daily mean of each day; ties give
    one row each. The day's maximum is a window over one row per station."""
    means = clean_daily_means(obs)
    w = Window.partitionBy(*KEYS)
    top = means.withColumn("_max", F.max("mean_temp").over(w)).where(F.col("mean_temp") == F.col("_max"))
    return top.select(*KEYS, STATION, "mean_temp")


def _day_number(col: str = "date"):
    return F.unix_date(F.col(col))


def station_temp_rolling_7day(obs: DataFrame) -> DataFrame:
    """Mean of a station's clean daily means over calendar days D-6..D that
    have one; missing days are skipped, not zero."""
    means = clean_daily_means(obs).withColumn("_dn", _day_number())
    w = Window.partitionBy(STATION).orderBy("_dn").rangeBetween(-6, 0)
    return means.select(
        STATION,
        *KEYS,
        F.avg("mean_temp").over(w).alias("rolling_mean"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_used"),
    )


def station_temp_day_change(obs: DataFrame) -> DataFrame:
    """Clean daily mean and its change from calendar day D-1 (NULL when D-1 has none)."""
    means = clean_daily_means(obs).withColumn("_dn", _day_number())
    w = Window.partitionBy(STATION).orderBy("_dn").rangeBetween(-1, -1)
    prev = F.max("mean_temp").over(w)
    return means.select(STATION, *KEYS, "mean_temp", (F.col("mean_temp") - prev).alias("change"))


def heat_wave_runs(obs: DataFrame, threshold: float = HOT_DAY_MEAN, min_days: int = HEAT_WAVE_MIN_DAYS) -> DataFrame:
    """Maximal runs of consecutive hot days per station, at least ``min_days`` long.

    Gaps and islands: within one station's hot days ordered by date, the day
    number minus the row number is constant exactly along a run of
    consecutive days.
    """
    hot = clean_daily_means(obs).where(F.col("mean_temp") >= threshold).withColumn("_dn", _day_number())
    w = Window.partitionBy(STATION).orderBy("_dn")
    runs = hot.withColumn("_run", F.col("_dn") - F.row_number().over(w))
    grouped = runs.groupBy(STATION, "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("mean_temp").alias("peak_mean"),
    )
    return grouped.where(F.col("days") >= min_days).select(STATION, "start_date", "end_date", "days", "peak_mean")


def frost_days_per_month(obs: DataFrame) -> DataFrame:
    """Days per station and month whose lowest valid temperature was below 0,
    and days with any valid temperature."""
    daily = valid_temperatures(obs).groupBy(STATION, *KEYS).agg(F.min("temp").alias("_min"))
    return daily.groupBy(STATION, "year", "month").agg(
        F.count(F.when(F.col("_min") < 0, 1)).alias("frost_days"),
        F.count(F.lit(1)).alias("observed_days"),
    )


def heating_degree_days(obs: DataFrame, base: float = HDD_BASE) -> DataFrame:
    """Sum over days of ``max(0, base - clean daily mean)`` per station and month."""
    means = clean_daily_means(obs)
    return means.groupBy(STATION, "year", "month").agg(
        F.sum(F.greatest(F.lit(0.0), F.lit(base) - F.col("mean_temp"))).alias("hdd"),
        F.count(F.lit(1)).alias("days"),
    )


def daily_temp_anomaly(obs: DataFrame) -> DataFrame:
    """Clean daily mean against the unweighted mean of the station's clean
    daily means in the same producer month."""
    means = clean_daily_means(obs)
    w = Window.partitionBy(STATION, "year", "month")
    month_mean = F.avg("mean_temp").over(w)
    return means.select(
        STATION,
        *KEYS,
        "mean_temp",
        month_mean.alias("month_mean"),
        (F.col("mean_temp") - month_mean).alias("anomaly"),
    )


def station_hour_profile(obs: DataFrame) -> DataFrame:
    """Mean valid temperature by hour of day per station, pooled over all days."""
    return (
        valid_temperatures(obs)
        .groupBy(STATION, F.hour("obs_time").cast("int").alias("hour"))
        .agg(F.avg("temp").alias("mean_temp"), F.count(F.lit(1)).alias("readings"))
    )


def monthly_station_extremes(obs: DataFrame) -> DataFrame:
    """Strongest wind, heaviest rain reading and lowest sea-level pressure per
    station and month, over real readings only (NULL when there is none)."""
    return (
        obs.where(F.col(STATION).isNotNull())
        .groupBy(STATION, "year", "month")
        .agg(
            F.max(clean("wind_speed")).alias("max_wind"),
            F.max(clean("rain")).alias("max_rain"),
            F.min(clean("pressure_sea")).alias("min_pressure_sea"),
        )
    )


def top_rain_stations_per_month(obs: DataFrame, top: int = 5) -> DataFrame:
    """Stations ranked by monthly rainfall (ties share a rank, the next rank
    skips); every station ranked ``top`` or better is kept."""
    totals = (
        obs.where(F.col(STATION).isNotNull())
        .groupBy("year", "month", STATION)
        .agg(F.sum("rain").alias("total_rain"))
        .where(F.col("total_rain").isNotNull())
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("total_rain").desc())
    ranked = totals.withColumn("rain_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rain_rank") <= top).select("year", "month", "rain_rank", STATION, "total_rain")

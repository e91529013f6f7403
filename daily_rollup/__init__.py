"""Daily weather-station rollups on Spark.

The package turns raw station readings into per-station averages (per day, per
month, per week, per region), publishes each day exactly once to a day-folder
Parquet tree or to a table partitioned by ``year, month, day``, and answers the
operational questions around that publication: which dates were requested,
which days are pending, stale, half-written or divergent between targets, and
how clean the input is.

Layout:

* ``functions``  column expressions (date arguments, measure cleaning, names)
* ``sources``    readers and writers (table folders, day folders, catalog tables)
* ``operators``  lazy DataFrame transforms; no I/O
* ``plans``      end-to-end jobs that read, transform and publish
* ``streaming``  Structured Streaming versions of the rollups
* ``jobs``       one ``(spark, data_dir)`` entry point per named query

``python -m daily_rollup`` runs the file job, the table job and their
backfills from the command line.
"""

from daily_rollup.schema import DAY_KEYS, MEASURES

__all__ = ["DAY_KEYS", "MEASURES"]

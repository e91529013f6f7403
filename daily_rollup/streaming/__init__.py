"""Structured Streaming rollups over readings as they arrive.

Sources are any streaming DataFrame with the observations layout (a folder
of Parquet files that loggers drop, or a message bus decoded upstream).
Results are kept exactly once: aggregations in update mode write each
micro-batch to its own folder through ``foreachBatch`` (a replayed batch
overwrites its own folder), and the current result is read back from those
folders. Overlapping windows and sessions keep small per-station-hour state
and are derived from it when read, so no state grows with the raw readings
of a busy station.
"""

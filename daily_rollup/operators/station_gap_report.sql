-- Per station and month, the longest time between successive readings and its start.
WITH times AS (SELECT DISTINCT station_id, obs_time FROM observations WHERE station_id IS NOT NULL),
gaps AS (
  SELECT station_id, obs_time AS gap_start, LEAD(obs_time) OVER (PARTITION BY station_id ORDER BY obs_time) AS gap_end
  FROM times
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY station_id, year(gap_start), month(gap_start) ORDER BY gap_end - gap_start DESC, gap_start
  ) AS place
  FROM gaps WHERE gap_end IS NOT NULL
)
SELECT station_id, CAST(year(gap_start) AS INT) AS year, CAST(month(gap_start) AS INT) AS month, gap_start, gap_end,
  (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM ranked WHERE place = 1

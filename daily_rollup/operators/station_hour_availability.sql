-- Share of operating clock hours with a reading, per station and month of 2024.
WITH oper AS (
  SELECT station_id, branch_name, CAST(d AS DATE) AS date
  FROM stations, generate_series(
    greatest(coalesce(opened_on, DATE '2024-01-01'), DATE '2024-01-01'),
    least(coalesce(closed_on, DATE '2024-12-31'), DATE '2024-12-31'), INTERVAL 1 DAY) AS g(d)
), expected AS (
  SELECT station_id, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, 24 * COUNT(*) AS expected_hours
  FROM oper GROUP BY 1, 2, 3
), reported AS (
  SELECT station_id, CAST(year(h) AS INT) AS year, CAST(month(h) AS INT) AS month, COUNT(DISTINCT h) AS reported_hours
  FROM (SELECT station_id, date_trunc('hour', obs_time) AS h FROM observations
        WHERE station_id IS NOT NULL AND obs_time >= TIMESTAMP '2024-01-01' AND obs_time < TIMESTAMP '2025-01-01')
  GROUP BY 1, 2, 3
)
SELECT e.station_id, e.year, e.month, CAST(e.expected_hours AS BIGINT) AS expected_hours,
  CAST(coalesce(r.reported_hours, 0) AS BIGINT) AS reported_hours,
  coalesce(r.reported_hours, 0) / e.expected_hours AS availability
FROM expected e LEFT JOIN reported r USING (station_id, year, month)
WHERE e.expected_hours > 0

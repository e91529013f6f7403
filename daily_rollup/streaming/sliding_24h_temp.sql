-- 24-hour windows of valid temperatures starting every hour.
SELECT station_id, date_trunc('hour', obs_time) - i * INTERVAL 1 HOUR AS window_start,
  AVG(temp) AS mean_temp, COUNT(*) AS readings
FROM observations, range(0, 24) r(i)
WHERE station_id IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> -99
GROUP BY 1, 2

-- Pressure at each time and its change from the latest reading 3 to 4 hours earlier.
WITH p AS (
  SELECT station_id, obs_time, MAX(pressure_sea) AS pressure FROM observations
  WHERE station_id IS NOT NULL AND pressure_sea IS NOT NULL AND NOT isnan(pressure_sea) AND pressure_sea <> -99
  GROUP BY ALL
)
SELECT a.station_id, a.obs_time, a.pressure, MAX(b.obs_time) AS earlier_time, a.pressure - arg_max(b.pressure, b.obs_time) AS tendency
FROM p a LEFT JOIN p b ON a.station_id = b.station_id
  AND b.obs_time BETWEEN a.obs_time - INTERVAL 4 HOUR AND a.obs_time - INTERVAL 3 HOUR
GROUP BY a.station_id, a.obs_time, a.pressure

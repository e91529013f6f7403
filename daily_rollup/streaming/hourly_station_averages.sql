-- One-hour windows of reading time per station.
SELECT station_id, date_trunc('hour', obs_time) AS window_start, COUNT(*) AS readings,
  AVG(temp) AS avg_temp, AVG(humidity) AS avg_humidity, AVG(wind_speed) AS avg_wind_speed, AVG(rain) AS avg_rain
FROM observations WHERE station_id IS NOT NULL
GROUP BY 1, 2

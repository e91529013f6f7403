-- Rows the file job writes for 20240211 (none if its marker is listed).
SELECT branch_name,
  AVG(temp) AS avg_temp,
  AVG(rain) AS avg_rain,
  AVG(snow) AS avg_snow,
  AVG(cloud_cover_total) AS avg_cloud_cover_total,
  AVG(cloud_cover_lowmiddle) AS avg_cloud_cover_lowmiddle,
  AVG(cloud_lowest) AS avg_cloud_lowest,
  AVG(humidity) AS avg_humidity,
  AVG(wind_speed) AS avg_wind_speed,
  AVG(pressure_local) AS avg_pressure_local,
  AVG(pressure_sea) AS avg_pressure_sea,
  AVG(pressure_vaper) AS avg_pressure_vaper,
  AVG(dew_point) AS avg_dew_point
FROM observations
WHERE year = 2024 AND month = 2 AND day = 11
  AND NOT EXISTS (SELECT 1 FROM published_days WHERE target = 'file' AND marker AND year = 2024 AND month = 2 AND day = 11)
GROUP BY branch_name

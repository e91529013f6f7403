-- Per-station averages of 2024-01-15 in the 16-column layout.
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
  AVG(dew_point) AS avg_dew_point,
  year, month, day
FROM observations
WHERE year = 2024 AND month = 1 AND day = 15
GROUP BY branch_name, year, month, day

-- Readings and non-NULL values per measure, per station and day.
SELECT branch_name, year, month, day, COUNT(*) AS readings,
  COUNT(temp) AS n_temp,
  COUNT(rain) AS n_rain,
  COUNT(snow) AS n_snow,
  COUNT(cloud_cover_total) AS n_cloud_cover_total,
  COUNT(cloud_cover_lowmiddle) AS n_cloud_cover_lowmiddle,
  COUNT(cloud_lowest) AS n_cloud_lowest,
  COUNT(humidity) AS n_humidity,
  COUNT(wind_speed) AS n_wind_speed,
  COUNT(pressure_local) AS n_pressure_local,
  COUNT(pressure_sea) AS n_pressure_sea,
  COUNT(pressure_vaper) AS n_pressure_vaper,
  COUNT(dew_point) AS n_dew_point
FROM observations GROUP BY 1, 2, 3, 4

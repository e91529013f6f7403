-- Network-wide averages per producer day.
SELECT year, month, day, COUNT(*) AS readings,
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
GROUP BY year, month, day

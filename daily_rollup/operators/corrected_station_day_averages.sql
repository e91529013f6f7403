-- Station-day averages over the latest version of each reading.
WITH latest AS (
  SELECT UNNEST(arg_max(o, loaded_at)) FROM observations o GROUP BY obs_id
)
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
FROM latest
GROUP BY branch_name, year, month, day

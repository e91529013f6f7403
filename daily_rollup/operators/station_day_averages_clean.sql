-- Station-day means as published, and without NaN and -99 per measure.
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
  AVG(temp) FILTER (WHERE temp <> -99 AND NOT isnan(temp::DOUBLE)) AS clean_avg_temp,
  AVG(rain) FILTER (WHERE rain <> -99 AND NOT isnan(rain::DOUBLE)) AS clean_avg_rain,
  AVG(snow) FILTER (WHERE snow <> -99 AND NOT isnan(snow::DOUBLE)) AS clean_avg_snow,
  AVG(cloud_cover_total) FILTER (WHERE cloud_cover_total <> -99 AND NOT isnan(cloud_cover_total::DOUBLE)) AS clean_avg_cloud_cover_total,
  AVG(cloud_cover_lowmiddle) FILTER (WHERE cloud_cover_lowmiddle <> -99 AND NOT isnan(cloud_cover_lowmiddle::DOUBLE)) AS clean_avg_cloud_cover_lowmiddle,
  AVG(cloud_lowest) FILTER (WHERE cloud_lowest <> -99 AND NOT isnan(cloud_lowest::DOUBLE)) AS clean_avg_cloud_lowest,
  AVG(humidity) FILTER (WHERE humidity <> -99 AND NOT isnan(humidity::DOUBLE)) AS clean_avg_humidity,
  AVG(wind_speed) FILTER (WHERE wind_speed <> -99 AND NOT isnan(wind_speed::DOUBLE)) AS clean_avg_wind_speed,
  AVG(pressure_local) FILTER (WHERE pressure_local <> -99 AND NOT isnan(pressure_local::DOUBLE)) AS clean_avg_pressure_local,
  AVG(pressure_sea) FILTER (WHERE pressure_sea <> -99 AND NOT isnan(pressure_sea::DOUBLE)) AS clean_avg_pressure_sea,
  AVG(pressure_vaper) FILTER (WHERE pressure_vaper <> -99 AND NOT isnan(pressure_vaper::DOUBLE)) AS clean_avg_pressure_vaper,
  AVG(dew_point) FILTER (WHERE dew_point <> -99 AND NOT isnan(dew_point::DOUBLE)) AS clean_avg_dew_point,
  year, month, day
FROM observations
GROUP BY branch_name, year, month, day

-- Rows per quarantine reason (first that applies).
SELECT reason, COUNT(*) AS rows FROM (
  SELECT CASE
    WHEN branch_name IS NULL THEN 'no_station'
    WHEN coalesce(temp = -99, false) OR coalesce(rain = -99, false) OR coalesce(snow = -99, false) OR coalesce(cloud_cover_total = -99, false) OR coalesce(cloud_cover_lowmiddle = -99, false) OR coalesce(cloud_lowest = -99, false) OR coalesce(humidity = -99, false) OR coalesce(wind_speed = -99, false) OR coalesce(pressure_local = -99, false) OR coalesce(pressure_sea = -99, false) OR coalesce(pressure_vaper = -99, false) OR coalesce(dew_point = -99, false) THEN 'sentinel'
    WHEN coalesce(isnan(temp), false) OR coalesce(isnan(rain), false) OR coalesce(isnan(snow), false) OR coalesce(isnan(cloud_cover_total), false) OR coalesce(isnan(cloud_cover_lowmiddle), false) OR coalesce(isnan(cloud_lowest), false) OR coalesce(isnan(humidity), false) OR coalesce(isnan(wind_speed), false) OR coalesce(isnan(pressure_local), false) OR coalesce(isnan(pressure_sea), false) OR coalesce(isnan(pressure_vaper), false) OR coalesce(isnan(dew_point), false) THEN 'nan'
    ELSE 'clean' END AS reason
  FROM observations
) GROUP BY reason

-- Rows published by the file backfill: requested valid days without a marker.
WITH parsed AS (
  SELECT *, CASE WHEN (length(date_arg) = 8 AND regexp_full_match(date_arg, '[0-9]{8}') AND try_strptime(date_arg, '%Y%m%d') IS NOT NULL) THEN CAST(try_strptime(date_arg, '%Y%m%d') AS DATE) END AS d
  FROM date_requests
), todo AS (
  SELECT DISTINCT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day
  FROM parsed WHERE job = 'file' AND d IS NOT NULL
  EXCEPT
  SELECT year, month, day FROM published_days WHERE target = 'file' AND marker
)
SELECT o.branch_name,
  AVG(o.temp) AS avg_temp,
  AVG(o.rain) AS avg_rain,
  AVG(o.snow) AS avg_snow,
  AVG(o.cloud_cover_total) AS avg_cloud_cover_total,
  AVG(o.cloud_cover_lowmiddle) AS avg_cloud_cover_lowmiddle,
  AVG(o.cloud_lowest) AS avg_cloud_lowest,
  AVG(o.humidity) AS avg_humidity,
  AVG(o.wind_speed) AS avg_wind_speed,
  AVG(o.pressure_local) AS avg_pressure_local,
  AVG(o.pressure_sea) AS avg_pressure_sea,
  AVG(o.pressure_vaper) AS avg_pressure_vaper,
  AVG(o.dew_point) AS avg_dew_point,
  o.year, o.month, o.day
FROM observations o JOIN todo t ON o.year = t.year AND o.month = t.month AND o.day = t.day
GROUP BY o.branch_name, o.year, o.month, o.day

-- The average table after all table-job requests, each seeing only the readings that had arrived.
WITH asked AS (
  SELECT requested_at, try_strptime(date_arg, '%Y%m%d') AS d
  FROM date_requests WHERE job = 'table' AND regexp_full_match(date_arg, '[0-9]{8}')
), published AS (
  SELECT o.year, o.month, o.day, MIN(a.requested_at) AS published_at
  FROM asked a JOIN (SELECT year, month, day, MIN(loaded_at) AS first FROM observations GROUP BY ALL) o
    ON o.year = year(a.d) AND o.month = month(a.d) AND o.day = day(a.d) AND a.requested_at >= o.first
  GROUP BY ALL
)
SELECT o.branch_name, AVG(temp) AS avg_temp, AVG(rain) AS avg_rain, AVG(snow) AS avg_snow, AVG(cloud_cover_total) AS avg_cloud_cover_total,
  AVG(cloud_cover_lowmiddle) AS avg_cloud_cover_lowmiddle, AVG(cloud_lowest) AS avg_cloud_lowest, AVG(humidity) AS avg_humidity,
  AVG(wind_speed) AS avg_wind_speed, AVG(pressure_local) AS avg_pressure_local, AVG(pressure_sea) AS avg_pressure_sea,
  AVG(pressure_vaper) AS avg_pressure_vaper, AVG(dew_point) AS avg_dew_point, o.year, o.month, o.day, p.published_at
FROM observations o JOIN published p ON p.year = o.year AND p.month = o.month AND p.day = o.day AND o.loaded_at <= p.published_at
GROUP BY o.branch_name, o.year, o.month, o.day, p.published_at

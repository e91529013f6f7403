-- Greatest rainfall per station within some hours; of windows with equal sums the last is named.
WITH r AS (
  SELECT station_id, obs_time, MAX(rain) AS rain FROM observations
  WHERE station_id IS NOT NULL AND rain >= 0 AND NOT isnan(rain)
  GROUP BY ALL
), sums AS (
  SELECT a.station_id, h.hours, a.obs_time, SUM(b.rain) AS total
  FROM r a CROSS JOIN (SELECT unnest([1, 3, 6, 12, 24]) AS hours) h
  JOIN r b ON a.station_id = b.station_id AND b.obs_time <= a.obs_time AND b.obs_time > a.obs_time - to_hours(h.hours)
  GROUP BY ALL
)
SELECT station_id, hours, MAX(total) AS max_rain, arg_max(obs_time, (round(total, 6), obs_time)) AS window_end
FROM sums GROUP BY station_id, hours

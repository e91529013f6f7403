-- Hourly temperatures of every registered station in 2024; silent hours estimated from the other stations of the province.
WITH register AS (SELECT DISTINCT station_id, province, opened_on, closed_on FROM stations),
own AS (
  SELECT r.station_id, r.province, date_trunc('hour', o.obs_time) AS hour_start, AVG(o.temp) AS temp
  FROM observations o JOIN (SELECT DISTINCT station_id, province FROM register) r USING (station_id)
  WHERE o.temp IS NOT NULL AND NOT isnan(o.temp) AND o.temp <> -99 AND o.obs_time IS NOT NULL GROUP BY 1, 2, 3
),
pairs AS (
  SELECT s.station_id, s.hour_start, s.temp - AVG(t.temp) AS difference
  FROM own s JOIN own t ON t.province = s.province AND t.hour_start = s.hour_start AND t.station_id <> s.station_id
  GROUP BY s.station_id, s.hour_start, s.temp
),
offsets AS (SELECT station_id, AVG(difference) AS shift FROM pairs GROUP BY station_id),
grid AS (
  SELECT DISTINCT station_id, province, d + INTERVAL (h) HOUR AS hour_start
  FROM register, generate_series(
    greatest(coalesce(opened_on, DATE '2024-01-01'), DATE '2024-01-01')::TIMESTAMP,
    least(coalesce(closed_on, DATE '2024-12-31'), DATE '2024-12-31')::TIMESTAMP, INTERVAL 1 DAY) AS g(d), range(24) AS t(h)
),
province_hours AS (SELECT province, hour_start, AVG(temp) AS temp FROM own GROUP BY 1, 2)
SELECT g.station_id, CAST(g.hour_start AS TIMESTAMP) AS hour_start, coalesce(o.temp, p.temp + f.shift) AS temp,
  CASE WHEN o.temp IS NOT NULL THEN 'observed' WHEN p.temp + f.shift IS NOT NULL THEN 'estimated' ELSE 'missing' END AS source
FROM grid g
LEFT JOIN own o ON o.station_id = g.station_id AND o.hour_start = g.hour_start AND o.province = g.province
LEFT JOIN province_hours p ON p.province = g.province AND p.hour_start = g.hour_start
LEFT JOIN offsets f ON f.station_id = g.station_id

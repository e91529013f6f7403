-- Temperatures per station, province and network, by month and by year.
WITH located AS (
  SELECT o.station_id, s.province, o.year, o.month, o.station_id AS station,
    CASE WHEN NOT isnan(o.temp) AND o.temp <> -99 THEN o.temp END AS t
  FROM observations o LEFT JOIN (SELECT DISTINCT station_id, province FROM stations) s USING (station_id)
)
SELECT CASE WHEN GROUPING(station_id) = 0 THEN 'station' WHEN GROUPING(province) = 0 THEN 'province' ELSE 'network' END AS area,
  province, station_id, CASE WHEN GROUPING(month) = 0 THEN 'month' ELSE 'year' END AS span, year, month,
  COUNT(*) AS readings, COUNT(DISTINCT station) AS stations, AVG(t) AS mean_temp, MIN(t) AS min_temp, MAX(t) AS max_temp
FROM located
GROUP BY GROUPING SETS (
  (province, station_id, year, month), (province, station_id, year), (province, year, month), (province, year), (year, month), (year)
)

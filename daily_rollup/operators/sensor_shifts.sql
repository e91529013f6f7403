-- Per station, the most likely break of its daily temperatures against the rest of its province.
WITH own AS (
  SELECT r.station_id, r.province, make_date(o.year, o.month, o.day) AS date, AVG(o.temp) AS temp
  FROM observations o JOIN (SELECT DISTINCT station_id, province FROM stations) r USING (station_id)
  WHERE o.temp IS NOT NULL AND NOT isnan(o.temp) AND o.temp <> -99 GROUP BY 1, 2, 3
),
daily AS (
  SELECT s.station_id, s.date, s.temp - AVG(t.temp) AS d
  FROM own s JOIN own t ON t.province = s.province AND t.date = s.date AND t.station_id <> s.station_id
  GROUP BY s.station_id, s.date, s.temp
),
series AS (
  SELECT station_id, date, d, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY date) AS k,
    COUNT(*) OVER (PARTITION BY station_id) AS n,
    (d - AVG(d) OVER (PARTITION BY station_id)) / nullif(stddev_samp(d) OVER (PARTITION BY station_id), 0) AS z
  FROM daily
),
steps AS (
  SELECT station_id, n, k, LEAD(date) OVER w AS break_date,
    k * power(AVG(z) OVER before, 2) + (n - k) * power(AVG(z) OVER rest, 2) AS t,
    AVG(d) OVER rest - AVG(d) OVER before AS shift
  FROM series
  WINDOW w AS (PARTITION BY station_id ORDER BY date),
    before AS (PARTITION BY station_id ORDER BY date ROWS UNBOUNDED PRECEDING),
    rest AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT station_id, CAST(n AS INT) AS days, break_date, t AS t_max, shift, t > 15 AS shifted
FROM steps WHERE n >= 30 AND k BETWEEN 10 AND n - 10
QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY t DESC, k) = 1

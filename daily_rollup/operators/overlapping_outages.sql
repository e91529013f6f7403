-- Per province and day, the number of silent stations and when most of them were silent at once.
WITH times AS (SELECT DISTINCT station_id, obs_time FROM observations WHERE station_id IS NOT NULL),
gaps AS (
  SELECT station_id, obs_time AS a, LEAD(obs_time) OVER (PARTITION BY station_id ORDER BY obs_time) AS b FROM times
),
cut AS (
  SELECT s.province, CAST(d AS DATE) AS day, g.station_id, greatest(g.a, d) AS a, least(g.b, d + INTERVAL 1 DAY) AS b
  FROM gaps g JOIN (SELECT DISTINCT station_id, province FROM stations) s USING (station_id),
    generate_series(date_trunc('day', g.a)::TIMESTAMP, g.b, INTERVAL 1 DAY) AS x(d)
  WHERE g.b > g.a + INTERVAL 3 HOUR AND greatest(g.a, d) < least(g.b, d + INTERVAL 1 DAY)
),
instants AS (SELECT DISTINCT province, day, a AS t FROM cut UNION SELECT DISTINCT province, day, b FROM cut),
levels AS (
  SELECT i.province, i.day, i.t, COUNT(DISTINCT c.station_id) AS silent
  FROM instants i LEFT JOIN cut c ON c.province = i.province AND c.day = i.day AND c.a <= i.t AND i.t < c.b
  GROUP BY 1, 2, 3
),
peaks AS (SELECT province, day, MAX(silent) AS most FROM levels GROUP BY 1, 2),
starts AS (
  SELECT l.province, l.day, p.most, MIN(l.t) AS peak_start FROM levels l JOIN peaks p ON p.province = l.province AND p.day = l.day AND l.silent = p.most
  GROUP BY 1, 2, 3
)
SELECT s.province, s.day, (SELECT COUNT(DISTINCT station_id) FROM cut c WHERE c.province = s.province AND c.day = s.day) AS silent_stations,
  s.most AS most_at_once, s.peak_start,
  least(coalesce((SELECT MIN(l.t) FROM levels l WHERE l.province = s.province AND l.day = s.day AND l.t > s.peak_start AND l.silent <> s.most),
    s.day + INTERVAL 1 DAY), s.day + INTERVAL 1 DAY) AS peak_end
FROM starts s

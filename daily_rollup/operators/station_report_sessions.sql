-- Reporting sessions per station split by gaps over three hours.
WITH gaps AS (
  SELECT station_id, obs_time,
    CASE WHEN LAG(obs_time) OVER (PARTITION BY station_id ORDER BY obs_time) IS NULL
           OR obs_time - LAG(obs_time) OVER (PARTITION BY station_id ORDER BY obs_time) > INTERVAL 3 HOUR
         THEN 1 ELSE 0 END AS new_session
  FROM observations WHERE station_id IS NOT NULL
), numbered AS (
  -- RANGE frame: readings with the same time share a session number.
  SELECT *, SUM(new_session) OVER (PARTITION BY station_id ORDER BY obs_time
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps
)
SELECT station_id, MIN(obs_time) AS session_start, MAX(obs_time) AS session_end, COUNT(*) AS readings
FROM numbered GROUP BY station_id, session

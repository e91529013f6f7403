-- Station ids with readings that the register lacks.
SELECT station_id, COUNT(*) AS rows, MIN(obs_time) AS first_obs, MAX(obs_time) AS last_obs,
  COUNT(DISTINCT branch_name) AS names
FROM observations
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY station_id

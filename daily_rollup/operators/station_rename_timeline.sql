-- Per station and spelling of its name, the first and last reading that carries it.
SELECT station_id, branch_name, MIN(obs_time) AS first_obs, MAX(obs_time) AS last_obs
FROM observations
WHERE station_id IS NOT NULL AND branch_name IS NOT NULL
GROUP BY station_id, branch_name

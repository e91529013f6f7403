-- Mean valid temperature by hour of day per station.
SELECT branch_name, CAST(hour(obs_time) AS INT) AS hour, AVG(temp) AS mean_temp, COUNT(*) AS readings
FROM observations WHERE branch_name IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp) AND temp <> -99
GROUP BY 1, 2

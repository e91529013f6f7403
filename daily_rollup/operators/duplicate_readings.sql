-- Sets of identical rows and their number of copies.
SELECT obs_id, loaded_at, branch_name, obs_time, COUNT(*) AS copies
FROM observations
GROUP BY obs_id, station_id, branch_name, obs_time, temp, rain, snow, cloud_cover_total, cloud_cover_lowmiddle, cloud_lowest, humidity, wind_speed, pressure_local, pressure_sea, pressure_vaper, dew_point, year, month, day, loaded_at
HAVING COUNT(*) >= 2

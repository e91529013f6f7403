-- Raw readings of 2024-01-15 without the day columns.
SELECT obs_id, station_id, branch_name, obs_time, temp, rain, snow, cloud_cover_total, cloud_cover_lowmiddle, cloud_lowest, humidity, wind_speed, pressure_local, pressure_sea, pressure_vaper, dew_point, loaded_at
FROM observations WHERE year = 2024 AND month = 1 AND day = 15

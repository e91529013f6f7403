-- Monthly wind, rain and pressure extremes over real readings.
SELECT branch_name, year, month,
  MAX(CASE WHEN wind_speed IS NOT NULL AND NOT isnan(wind_speed) AND wind_speed <> -99 THEN wind_speed END) AS max_wind,
  MAX(CASE WHEN rain IS NOT NULL AND NOT isnan(rain) AND rain <> -99 THEN rain END) AS max_rain,
  MIN(CASE WHEN pressure_sea IS NOT NULL AND NOT isnan(pressure_sea) AND pressure_sea <> -99 THEN pressure_sea END) AS min_pressure_sea
FROM observations WHERE branch_name IS NOT NULL
GROUP BY 1, 2, 3

-- Each grid point's temperature from the five nearest stations with a mean that day.
WITH means AS (
  SELECT station_id, year, month, day, AVG(temp) AS mean_temp FROM observations
  WHERE temp IS NOT NULL AND NOT isnan(temp) AND temp <> -99
  GROUP BY ALL
), grid AS (
  SELECT 33.25 + 0.25 * a.i AS latitude, 124.5 + 0.25 * b.i AS longitude FROM range(22) a(i), range(29) b(i)
), distances AS (
  SELECT g.latitude::DOUBLE AS latitude, g.longitude::DOUBLE AS longitude, s.station_id, round(2 * 6371 * asin(sqrt(least(1,
    sin(radians(s.latitude - g.latitude) / 2) ** 2
    + cos(radians(g.latitude)) * cos(radians(s.latitude)) * sin(radians(s.longitude - g.longitude) / 2) ** 2))), 6) AS km
  FROM grid g, stations s WHERE s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
), nearest AS (
  SELECT *, MIN(km) OVER (PARTITION BY latitude, longitude, year, month, day) AS nearest_km
  FROM distances JOIN means USING (station_id)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY latitude, longitude, year, month, day ORDER BY km, station_id) <= 5
)
SELECT latitude, longitude, year, month, day,
  CASE WHEN nearest_km = 0 THEN AVG(mean_temp) FILTER (km = 0) ELSE SUM(mean_temp / km ** 2) / SUM(1 / km ** 2) END AS temp,
  nearest_km, COUNT(*)::INT AS stations_used
FROM nearest GROUP BY latitude, longitude, year, month, day, nearest_km

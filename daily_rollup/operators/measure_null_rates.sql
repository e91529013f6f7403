-- Monthly share of NULL values per measure.
WITH long AS (
  SELECT year, month, 'temp' AS measure, temp IS NULL AS missing FROM observations
  UNION ALL
  SELECT year, month, 'rain' AS measure, rain IS NULL AS missing FROM observations
  UNION ALL
  SELECT year, month, 'snow' AS measure, snow IS NULL AS missing FROM observations
  UNION ALL
  SELECT year, month, 'cloud_cover_total' AS measure, cloud_cover_total IS NULL AS missing FROM observations
  UNION ALL
  SELECT year, month, 'cloud_cover_lowmiddle' AS measure, cloud_cover_lowmiddle IS NULL AS missing FROM observations
  UNION ALL
  SELECT year, month, 'cloud_lowest' AS measure, cloud_lowest IS NULL AS missing FROM observations
  UNION ALL
  SELECT year, month, 'humidity' AS measure, humidity IS NULL AS missing FROM observations
  UNION ALL
  SELECT year, month, 'wind_speed' AS measure, wind_speed IS NULL AS missing FROM observations
  UNION ALL
  SELECT year, month, 'pressure_local' AS measure, pressure_local IS NULL AS missing FROM observations
  UNION ALL
  SELECT year, month, 'pressure_sea' AS measure, pressure_sea IS NULL AS missing FROM observations
  UNION ALL
  SELECT year, month, 'pressure_vaper' AS measure, pressure_vaper IS NULL AS missing FROM observations
  UNION ALL
  SELECT year, month, 'dew_point' AS measure, dew_point IS NULL AS missing FROM observations
)
SELECT year, month, measure, COUNT(*) AS rows, COUNT(*) FILTER (WHERE missing) AS nulls,
  COUNT(*) FILTER (WHERE missing) / COUNT(*) AS null_rate
FROM long
GROUP BY 1, 2, 3

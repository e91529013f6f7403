-- Operating days of 2024 on which a registered station sent nothing.
WITH oper AS (
  SELECT station_id, branch_name, CAST(d AS DATE) AS date
  FROM stations, generate_series(
    greatest(coalesce(opened_on, DATE '2024-01-01'), DATE '2024-01-01'),
    least(coalesce(closed_on, DATE '2024-12-31'), DATE '2024-12-31'), INTERVAL 1 DAY) AS g(d)
)
SELECT station_id, branch_name, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
  CAST(day(date) AS INT) AS day
FROM oper o
WHERE NOT EXISTS (
  SELECT 1 FROM observations b
  WHERE b.station_id = o.station_id AND b.year = year(o.date) AND b.month = month(o.date) AND b.day = day(o.date)
)

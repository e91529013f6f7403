-- Five wettest stations per month, ties sharing a rank.
WITH totals AS (
  SELECT year, month, branch_name, SUM(rain) AS total_rain
  FROM observations WHERE branch_name IS NOT NULL
  GROUP BY 1, 2, 3 HAVING SUM(rain) IS NOT NULL
), ranked AS (
  SELECT year, month, CAST(RANK() OVER (PARTITION BY year, month ORDER BY total_rain DESC) AS INT) AS rain_rank,
    branch_name, total_rain
  FROM totals
)
SELECT * FROM ranked WHERE rain_rank <= 5

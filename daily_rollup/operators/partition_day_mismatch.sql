-- Readings whose producer day is not their calendar date.
SELECT year, month, day, CAST(obs_time AS DATE) AS obs_date, COUNT(*) AS rows
FROM observations WHERE make_date(year, month, day) <> CAST(obs_time AS DATE)
GROUP BY 1, 2, 3, 4

-- Rows per producer day, as laid out in day folders.
SELECT year, month, day, COUNT(*) AS rows FROM observations GROUP BY 1, 2, 3

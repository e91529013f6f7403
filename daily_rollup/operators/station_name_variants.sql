-- Raw names sharing a normalised form with another raw name.
WITH names AS (
  SELECT branch_name, lower(trim(nfc_normalize(branch_name))) AS normalized, COUNT(*) AS rows
  FROM observations WHERE branch_name IS NOT NULL GROUP BY branch_name
)
SELECT normalized, branch_name, rows FROM names
QUALIFY COUNT(*) OVER (PARTITION BY normalized) >= 2

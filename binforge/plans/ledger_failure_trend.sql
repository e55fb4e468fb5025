WITH ledger AS (
  SELECT target, day, NULLIF(trim(line, chr(32) || chr(9) || chr(13) || chr(10)), '') AS crate FROM failure_ledger
)
SELECT target, day, COUNT(crate) AS failures, COUNT(DISTINCT crate) AS packages,
  COUNT(*) FILTER (WHERE crate IS NULL) AS blank_lines
FROM ledger GROUP BY target, day

WITH ledger AS (
  SELECT target, day, NULLIF(trim(line, chr(32) || chr(9) || chr(13) || chr(10)), '') AS crate FROM failure_ledger
),
files AS (
  SELECT target, day, COUNT(crate) AS failures FROM ledger GROUP BY target, day
),
recent AS (
  SELECT target, day, CAST(row_number() OVER (PARTITION BY target ORDER BY day DESC) AS INTEGER) AS rank, failures
  FROM files QUALIFY rank <= 7
),
excluded AS (
  SELECT l.target, l.crate, COUNT(*) AS failures
  FROM ledger l JOIN recent r ON r.target = l.target AND r.day = l.day
  WHERE l.crate IS NOT NULL GROUP BY l.target, l.crate HAVING COUNT(*) >= 5
),
demand AS (
  SELECT target, crate, COUNT(*) AS events, COUNT(*) FILTER (WHERE status = 'built-from-source') AS from_source
  FROM install_events WHERE ts >= TIMESTAMPTZ '2026-11-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY target, crate
)
SELECT e.target, e.crate, e.failures, d.events, d.from_source
FROM excluded e JOIN demand d ON d.target = e.target AND d.crate = e.crate

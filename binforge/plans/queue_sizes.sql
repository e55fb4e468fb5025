WITH period_events AS (SELECT * FROM install_events WHERE ts >= TIMESTAMPTZ '2026-11-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00'),
targets AS (SELECT * FROM (VALUES ('x86_64-apple-darwin'), ('aarch64-apple-darwin'), ('x86_64-unknown-linux-gnu'), ('x86_64-unknown-linux-musl'), ('x86_64-pc-windows-msvc'), ('aarch64-pc-windows-msvc'), ('aarch64-unknown-linux-gnu'), ('aarch64-unknown-linux-musl'), ('armv7-unknown-linux-musleabihf'), ('armv7-unknown-linux-gnueabihf')) AS v(target)),
defaults AS (
  SELECT c.id AS crate_id, c.name AS crate, dv.version_id, v.num, v.yanked, v.bin_names
  FROM crates c
  JOIN default_versions dv ON dv.crate_id = c.id
  JOIN crate_versions v ON v.crate_id = dv.crate_id AND v.id = dv.version_id
),
popular AS (
  SELECT d.crate FROM defaults d JOIN crate_downloads cd ON cd.crate_id = d.crate_id
  WHERE d.bin_names IS NOT NULL AND d.bin_names <> '{}' AND d.yanked = 'f' AND cd.downloads > 200000
),
ledger AS (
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
q AS (
  SELECT 'failed' AS queue, target, crate, version FROM (SELECT DISTINCT target, crate, version FROM period_events
    WHERE status IN ('built-from-source', 'not-found')) WHERE target IN (SELECT target FROM targets)
  UNION ALL
  SELECT 'requested', target, crate, version FROM (SELECT DISTINCT target, crate, version FROM period_events)
    WHERE target IN (SELECT target FROM targets)
  UNION ALL
  SELECT 'popular', t.target, p.crate, CAST(NULL AS VARCHAR) FROM popular p CROSS JOIN targets t
),
kept AS (
  SELECT * FROM q WHERE NOT EXISTS (SELECT 1 FROM excluded e WHERE e.target = q.target AND e.crate = q.crate)
),
queued AS (
  SELECT queue, target, crate, version,
    CAST(row_number() OVER (PARTITION BY queue, target ORDER BY md5('42|' || queue || '|' || CASE WHEN queue = 'popular' THEN '' ELSE target END || '|' || COALESCE(crate, '') || '|' || COALESCE(version, '')), crate NULLS FIRST, version NULLS FIRST) - 1 AS INTEGER) AS pos
  FROM kept
),
grid AS (SELECT qn.queue, t.target FROM (VALUES ('failed'), ('requested'), ('popular')) AS qn(queue) CROSS JOIN targets t)
SELECT g.queue, g.target, COUNT(k.queue) AS items
FROM grid g LEFT JOIN kept k ON k.queue = g.queue AND k.target = g.target
GROUP BY g.queue, g.target

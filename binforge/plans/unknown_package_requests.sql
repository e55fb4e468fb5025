SELECT e.crate, COUNT(*) AS events, MIN(e.ts) AS first_ts, MAX(e.ts) AS last_ts
FROM install_events e
WHERE e.crate IS NULL OR NOT EXISTS (SELECT 1 FROM crates c WHERE c.name = e.crate)
GROUP BY e.crate

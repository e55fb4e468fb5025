SELECT crate, target, version, status, MAX(ts) AS last_seen, COUNT(*) AS events
FROM install_events GROUP BY crate, target, version, status

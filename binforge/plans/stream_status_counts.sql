SELECT target, status, CAST(SUM(count) AS BIGINT) AS installs, MAX(ts) AS last_ts
FROM install_events GROUP BY target, status

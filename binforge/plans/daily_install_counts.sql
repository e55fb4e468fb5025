SELECT CAST(timezone('UTC', ts) AS DATE) AS day, target, status,
  CAST(SUM(count) AS BIGINT) AS installs, COUNT(DISTINCT crate) AS packages
FROM install_events GROUP BY 1, 2, 3

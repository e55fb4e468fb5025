SELECT CAST(timezone('UTC', ts) AS DATE) AS day, agent, COUNT(*) AS events,
  COUNT(DISTINCT crate) AS packages, COUNT(*) FILTER (WHERE status IS NULL) AS without_status
FROM install_events GROUP BY 1, 2

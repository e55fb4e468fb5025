WITH logged AS (SELECT DISTINCT run_id FROM build_logs)
SELECT CAST(substr(r.createdAt, 1, 10) AS DATE) AS day, r.status, r.conclusion, COUNT(*) AS runs,
  COUNT(*) FILTER (WHERE r.attempt > 1) AS retried, COUNT(l.run_id) AS with_logs
FROM workflow_runs r LEFT JOIN logged l ON l.run_id = r.databaseId
GROUP BY 1, 2, 3

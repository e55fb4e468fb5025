WITH listing AS (
  SELECT *, CAST(row_number() OVER (ORDER BY createdAt DESC, databaseId DESC) AS INTEGER) AS run_pos FROM workflow_runs
),
failing AS (
  SELECT databaseId, url, createdAt, run_pos FROM listing
  WHERE run_pos <= 100 AND status = 'completed' AND conclusion = 'failure'
)
SELECT databaseId, url, createdAt, run_pos FROM failing

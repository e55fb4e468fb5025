WITH listing AS (
  SELECT *, CAST(row_number() OVER (ORDER BY createdAt DESC, databaseId DESC) AS INTEGER) AS run_pos FROM workflow_runs
),
failing AS (
  SELECT databaseId, url, createdAt, run_pos FROM listing
  WHERE run_pos <= 100 AND status = 'completed' AND conclusion = 'failure'
),
tidy AS (
  SELECT l.run_id, l.line_no, regexp_replace(job, '^build-popular-package-(.*)-$', '\1') AS job, l.step, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      timestamp_and_message, '^[^ ]* ', ''),
      '^error: failed to run custom build command for `(.*) v.*`$', 'error: failed to run custom build command for `\1 <snipped version>`'),
      '^error: could not compile `.*` \(bin .*\) due to .* previous error', '<ignore: \0>'),
      '^error: failed to compile `.*`, intermediate artifacts can be found at.*', '<ignore: \0>'),
      '^warning: build failed, waiting for other jobs to finish...', '<ignore: \0>') AS message, f.run_pos, f.url
  FROM build_logs l JOIN failing f ON f.databaseId = l.run_id
),
flagged AS (
  SELECT *, COALESCE(starts_with(message, 'error: '), false) AS t1,
    COALESCE((starts_with(message, 'warning: ') AND NOT starts_with(message, 'warning: no Cargo.lock file published in '))
      OR contains(message, 'failed to select a version for the requirement'), false) AS t2,
    COALESCE(regexp_matches(message, '^error(\[E[0-9]*\])?: '), false) AS t3
  FROM tidy
),
tiered AS (
  SELECT *, min(CASE WHEN t1 THEN 1 WHEN t2 THEN 2 WHEN t3 THEN 3 END) OVER (PARTITION BY run_id) AS tier FROM flagged
),
diag AS (
  SELECT run_id, run_pos, job, step, url, message, CAST(tier AS INTEGER) AS tier, min(line_no) AS line_no
  FROM tiered WHERE (tier = 1 AND t1) OR (tier = 2 AND t2)
  GROUP BY run_id, run_pos, job, step, url, message, tier
  UNION ALL
  SELECT run_id, run_pos, job, step, url, message, CAST(tier AS INTEGER) AS tier, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS rn FROM tiered WHERE tier = 3 AND t3
  ) WHERE rn <= 5
)
SELECT message, COUNT(*) AS count, arg_min(job, [run_pos, line_no]) AS example_job,
  arg_min(url, [run_pos, line_no]) AS example_url
FROM diag GROUP BY message ORDER BY count DESC, message

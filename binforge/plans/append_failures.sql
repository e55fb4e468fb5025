WITH targets AS (SELECT * FROM (VALUES ('x86_64-apple-darwin'), ('aarch64-apple-darwin'), ('x86_64-unknown-linux-gnu'), ('x86_64-unknown-linux-musl'), ('x86_64-pc-windows-msvc'), ('aarch64-pc-windows-msvc'), ('aarch64-unknown-linux-gnu'), ('aarch64-unknown-linux-musl'), ('armv7-unknown-linux-musleabihf'), ('armv7-unknown-linux-gnueabihf')) AS v(target)),
failed AS (SELECT databaseId AS run_id, createdAt FROM workflow_runs WHERE status = 'completed' AND conclusion = 'failure'),
jobs AS (SELECT DISTINCT l.run_id, l.job FROM build_logs l JOIN failed f ON f.run_id = l.run_id),
bodies AS (SELECT run_id, job, regexp_extract(job, '^build-popular-package-(.*)-$', 1) AS body FROM jobs),
bt AS (SELECT b.*, t.target FROM bodies b JOIN targets t ON b.body <> '' AND ends_with(b.body, '-' || t.target)),
pairs AS (SELECT DISTINCT name, name || '-' || vers AS k FROM version_index),
matched AS (
  SELECT DISTINCT bt.run_id, bt.job, bt.target, p.name FROM bt
  JOIN pairs p ON p.k = substr(bt.body, 1, length(bt.body) - length(bt.target) - 1)
)
SELECT m.target, strftime(CAST(substr(f.createdAt, 1, 10) AS DATE), '%y-%m-%d') AS day, m.name AS line
FROM matched m JOIN failed f ON f.run_id = m.run_id

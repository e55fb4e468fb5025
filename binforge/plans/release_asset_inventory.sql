WITH targets AS (SELECT * FROM (VALUES ('x86_64-apple-darwin'), ('aarch64-apple-darwin'), ('x86_64-unknown-linux-gnu'), ('x86_64-unknown-linux-musl'), ('x86_64-pc-windows-msvc'), ('aarch64-pc-windows-msvc'), ('aarch64-unknown-linux-gnu'), ('aarch64-unknown-linux-musl'), ('armv7-unknown-linux-musleabihf'), ('armv7-unknown-linux-gnueabihf')) AS v(target)),
rows AS (SELECT tag, x.name AS asset, x.size AS size, x.created_at AS created_at
  FROM (SELECT tag, unnest(assets) AS x FROM release_assets)),
m AS (SELECT r.*, t.target FROM rows r JOIN targets t ON ends_with(r.asset, '-' || t.target || '.tar.gz'))
SELECT t.target, COUNT(m.target) AS archives, COUNT(m.target) FILTER (WHERE ends_with(m.tag, '-' || m.target)) AS legacy,
  CAST(COALESCE(SUM(m.size), 0) AS BIGINT) AS total_bytes, MAX(m.created_at) AS newest
FROM targets t LEFT JOIN m ON m.target = t.target GROUP BY t.target

WITH targets AS (SELECT * FROM (VALUES ('x86_64-apple-darwin'), ('aarch64-apple-darwin'), ('x86_64-unknown-linux-gnu'), ('x86_64-unknown-linux-musl'), ('x86_64-pc-windows-msvc'), ('aarch64-pc-windows-msvc'), ('aarch64-unknown-linux-gnu'), ('aarch64-unknown-linux-musl'), ('armv7-unknown-linux-musleabihf'), ('armv7-unknown-linux-gnueabihf')) AS v(target)),
assets AS (
  SELECT DISTINCT tag, x.name AS asset FROM (SELECT tag, unnest(assets) AS x FROM release_assets)
),
y AS (SELECT name AS crate, vers FROM version_index GROUP BY name, vers HAVING arg_min(yanked, seq)),
cand AS (
  SELECT y.crate, y.vers, t.target, y.crate || '-' || y.vers AS tag FROM y CROSS JOIN targets t
  UNION ALL
  SELECT y.crate, y.vers, t.target, y.crate || '-' || y.vers || '-' || t.target FROM y CROSS JOIN targets t
)
SELECT DISTINCT c.crate, c.vers, c.target, c.tag FROM cand c
JOIN assets a ON a.tag = c.tag AND a.asset = c.crate || '-' || c.vers || '-' || c.target || '.tar.gz'

WITH targets AS (SELECT * FROM (VALUES ('x86_64-apple-darwin'), ('aarch64-apple-darwin'), ('x86_64-unknown-linux-gnu'), ('x86_64-unknown-linux-musl'), ('x86_64-pc-windows-msvc'), ('aarch64-pc-windows-msvc'), ('aarch64-unknown-linux-gnu'), ('aarch64-unknown-linux-musl'), ('armv7-unknown-linux-musleabihf'), ('armv7-unknown-linux-gnueabihf')) AS v(target)),
rows AS (SELECT tag, x.name AS asset, x.size AS size FROM (SELECT tag, unnest(assets) AS x FROM release_assets))
SELECT tag, asset, max(size) AS size FROM rows r
WHERE NOT EXISTS (
  SELECT 1 FROM targets t
  WHERE r.asset = r.tag || '-' || t.target || '.tar.gz' OR (ends_with(r.tag, '-' || t.target) AND r.asset = r.tag || '.tar.gz')
)
GROUP BY tag, asset
UNION ALL
SELECT tag, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT) FROM release_assets WHERE len(assets) = 0

WITH lines AS (
  SELECT name, vers, seq, yanked, features FROM version_index
  QUALIFY row_number() OVER (PARTITION BY name, seq) = 1
),
stable AS (
  SELECT name, vers, seq, features,
    CAST(regexp_extract(split_part(vers, '+', 1), '^([0-9]+)\.([0-9]+)\.([0-9]+)$', 1) AS BIGINT) AS major,
    CAST(regexp_extract(split_part(vers, '+', 1), '^([0-9]+)\.([0-9]+)\.([0-9]+)$', 2) AS BIGINT) AS minor,
    CAST(regexp_extract(split_part(vers, '+', 1), '^([0-9]+)\.([0-9]+)\.([0-9]+)$', 3) AS BIGINT) AS patch
  FROM lines
  WHERE name IS NOT NULL AND name <> '' AND yanked = false
    AND regexp_matches(split_part(vers, '+', 1), '^[0-9]+\.[0-9]+\.[0-9]+$')
),
latest AS (
  SELECT name, vers, seq, features, major, minor, patch FROM stable
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY major DESC, minor DESC, patch DESC, seq ASC) = 1
),
pinned AS (
  SELECT name, vers, arg_min(features, seq) AS features FROM stable GROUP BY name, vers
),
defaults AS (
  SELECT c.id AS crate_id, c.name AS crate, dv.version_id, v.num, v.yanked, v.bin_names
  FROM crates c
  JOIN default_versions dv ON dv.crate_id = c.id
  JOIN crate_versions v ON v.crate_id = dv.crate_id AND v.id = dv.version_id
),
popular AS (
  SELECT d.crate FROM defaults d JOIN crate_downloads cd ON cd.crate_id = d.crate_id
  WHERE d.bin_names IS NOT NULL AND d.bin_names <> '{}' AND d.yanked = 'f' AND cd.downloads > 200000
),
targets AS (SELECT * FROM (VALUES ('x86_64-apple-darwin'), ('aarch64-apple-darwin'), ('x86_64-unknown-linux-gnu'), ('x86_64-unknown-linux-musl'), ('x86_64-pc-windows-msvc'), ('aarch64-pc-windows-msvc'), ('aarch64-unknown-linux-gnu'), ('aarch64-unknown-linux-musl'), ('armv7-unknown-linux-musleabihf'), ('armv7-unknown-linux-gnueabihf')) AS v(target)),
assets AS (
  SELECT DISTINCT tag, x.name AS asset FROM (SELECT tag, unnest(assets) AS x FROM release_assets)
),
pairs AS (
  SELECT p.crate, l.vers, t.target FROM popular p JOIN latest l ON l.name = p.crate CROSS JOIN targets t
),
flags AS (
  SELECT crate, vers, target, EXISTS (SELECT 1 FROM assets a WHERE a.tag = crate || '-' || vers AND a.asset = crate || '-' || vers || '-' || target || '.tar.gz') AS cur,
    EXISTS (SELECT 1 FROM assets a WHERE a.tag = crate || '-' || vers || '-' || target AND a.asset = crate || '-' || vers || '-' || target || '.tar.gz') AS leg
  FROM pairs
),
per AS (
  SELECT target, COUNT(*) AS packages, COUNT(*) FILTER (WHERE cur) AS built,
    COUNT(*) FILTER (WHERE NOT cur AND leg) AS legacy_only
  FROM flags GROUP BY target
)
SELECT t.target, COALESCE(p.packages, 0) AS packages, COALESCE(p.built, 0) AS built,
  COALESCE(p.legacy_only, 0) AS legacy_only,
  CASE WHEN COALESCE(p.packages, 0) > 0 THEN p.built / p.packages END AS coverage
FROM targets t LEFT JOIN per p ON p.target = t.target

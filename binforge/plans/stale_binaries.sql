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
targets AS (SELECT * FROM (VALUES ('x86_64-apple-darwin'), ('aarch64-apple-darwin'), ('x86_64-unknown-linux-gnu'), ('x86_64-unknown-linux-musl'), ('x86_64-pc-windows-msvc'), ('aarch64-pc-windows-msvc'), ('aarch64-unknown-linux-gnu'), ('aarch64-unknown-linux-musl'), ('armv7-unknown-linux-musleabihf'), ('armv7-unknown-linux-gnueabihf')) AS v(target)),
assets AS (
  SELECT DISTINCT tag, x.name AS asset FROM (SELECT tag, unnest(assets) AS x FROM release_assets)
),
built AS (
  SELECT s.name AS crate, t.target, s.vers, s.major, s.minor, s.patch, s.seq FROM stable s CROSS JOIN targets t
  WHERE EXISTS (SELECT 1 FROM assets a WHERE a.tag = s.name || '-' || s.vers AND a.asset = s.name || '-' || s.vers || '-' || t.target || '.tar.gz')
),
newest AS (
  SELECT * FROM built
  QUALIFY row_number() OVER (PARTITION BY crate, target ORDER BY major DESC, minor DESC, patch DESC, seq ASC) = 1
)
SELECT n.crate, n.target, n.vers AS built_vers, l.vers AS latest_vers
FROM newest n JOIN latest l ON l.name = n.crate
WHERE n.major < l.major OR (n.major = l.major AND (n.minor < l.minor OR (n.minor = l.minor AND n.patch < l.patch)))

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
)
SELECT l.name AS crate, l.vers AS version, t.target, CASE WHEN l.name = 'gitoxide' THEN 'max-pure' WHEN l.name = 'sccache' THEN 'vendored-openssl'
    ELSE COALESCE(array_to_string(list_filter(map_keys(l.features), lambda k: contains(k, 'vendored') OR contains(k, 'bundled')), ','), '') END AS features,
  (l.name = 'gitoxide') AS no_default_features, CASE WHEN ends_with(t.target, '-apple-darwin') THEN 'macos-latest' WHEN ends_with(t.target, '-pc-windows-msvc') THEN 'windows-latest' ELSE 'ubuntu-latest' END AS build_os, 'main' AS branch
FROM latest l CROSS JOIN targets t
WHERE l.name = 'sccache' AND NOT EXISTS (SELECT 1 FROM assets a WHERE a.tag = l.name || '-' || l.vers AND a.asset = l.name || '-' || l.vers || '-' || t.target || '.tar.gz')

WITH norm AS (
  SELECT request_id, split_part(spec, '@', 1) AS crate,
    COALESCE(version_override, CASE WHEN position('@' IN spec) > 0 THEN substr(spec, position('@' IN spec) + 1) END) AS version,
    CASE WHEN target IS NOT NULL THEN target
      WHEN len(string_split(host_triple, '-')) >= 3 THEN
        string_split(host_triple, '-')[1] || '-' ||
        CASE WHEN string_split(host_triple, '-')[3] = 'linux' THEN 'unknown' ELSE string_split(host_triple, '-')[2] END
        || '-' || array_to_string(string_split(host_triple, '-')[3:], '-')
    END AS target,
    CASE WHEN target IS NULL AND NOT COALESCE(len(string_split(host_triple, '-')) >= 3, false) THEN 'invalid host triple' END AS error
  FROM install_requests
),
lines AS (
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
assets AS (
  SELECT DISTINCT tag, x.name AS asset FROM (SELECT tag, unnest(assets) AS x FROM release_assets)
),
r AS (
  SELECT n.request_id, n.crate, CASE WHEN n.version IS NOT NULL OR n.error IS NOT NULL THEN n.version ELSE l.vers END AS version,
    n.target, n.error, q.fallback
  FROM norm n JOIN install_requests q ON q.request_id = n.request_id LEFT JOIN latest l ON l.name = n.crate
),
f AS (
  SELECT *, EXISTS (SELECT 1 FROM assets a WHERE a.tag = crate || '-' || version AND a.asset = crate || '-' || version || '-' || target || '.tar.gz') AS cur, EXISTS (SELECT 1 FROM assets a WHERE a.tag = crate || '-' || version || '-' || target AND a.asset = crate || '-' || version || '-' || target || '.tar.gz') AS leg FROM r
)
SELECT request_id, crate, version, target,
  CASE WHEN error IS NOT NULL OR version IS NULL THEN 'unavailable' WHEN cur THEN 'current' WHEN leg THEN 'legacy'
    WHEN fallback THEN 'source' ELSE 'unavailable' END AS action,
  CASE WHEN error IS NOT NULL OR version IS NULL THEN NULL
    WHEN cur THEN 'https://downloads.example.test/releases/download/' || crate || '-' || version || '/' || crate || '-' || version || '-' || target || '.tar.gz'
    WHEN leg THEN 'https://downloads.example.test/releases/download/' || crate || '-' || version || '-' || target || '/' || crate || '-' || version || '-' || target || '.tar.gz'
  END AS url,
  CASE WHEN error IS NOT NULL THEN error WHEN version IS NULL THEN 'no latest version'
    WHEN cur OR leg OR fallback THEN NULL ELSE 'not found' END AS error
FROM f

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
per_version AS (
  SELECT crate, version, COUNT(*) AS n FROM install_events WHERE ts >= TIMESTAMPTZ '2026-11-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND crate IS NOT NULL GROUP BY crate, version
),
j AS (
  SELECT p.*, l.vers AS latest_vers, COALESCE(p.version IS NULL OR p.version = l.vers, false) AS on_latest
  FROM per_version p LEFT JOIN latest l ON l.name = p.crate
)
SELECT crate, any_value(latest_vers) AS latest_vers, CAST(SUM(n) AS BIGINT) AS events,
  CAST(SUM(CASE WHEN on_latest THEN n ELSE 0 END) AS BIGINT) AS latest_requests,
  CAST(SUM(CASE WHEN on_latest THEN 0 ELSE n END) AS BIGINT) AS pinned_requests,
  COUNT(CASE WHEN NOT on_latest THEN version END) AS pinned_versions
FROM j GROUP BY crate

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
req AS (SELECT DISTINCT crate, version FROM install_events WHERE ts >= TIMESTAMPTZ '2026-11-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00'),
resolved AS (
  SELECT r.*, r.version AS vers, p.features FROM req r JOIN pinned p ON p.name = r.crate AND p.vers = r.version
  WHERE r.version IS NOT NULL
  UNION ALL
  SELECT r.*, l.vers, l.features FROM req r JOIN latest l ON l.name = r.crate WHERE r.version IS NULL
)
SELECT crate, version AS requested, vers FROM resolved

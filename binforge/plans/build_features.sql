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
)
SELECT name, vers, CASE WHEN name = 'gitoxide' THEN 'max-pure' WHEN name = 'sccache' THEN 'vendored-openssl'
    ELSE COALESCE(array_to_string(list_filter(map_keys(features), lambda k: contains(k, 'vendored') OR contains(k, 'bundled')), ','), '') END AS features, (name = 'gitoxide') AS no_default_features
FROM latest

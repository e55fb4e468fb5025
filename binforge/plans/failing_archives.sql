WITH stable AS (
  SELECT name, vers, seq, string_split(split_part(vers, '+', 1), '.')::BIGINT[] AS parts
  FROM version_index
  WHERE name <> '' AND NOT yanked AND regexp_full_match(split_part(vers, '+', 1), '[0-9]+\.[0-9]+\.[0-9]+')
),
latest AS (SELECT name, vers FROM stable QUALIFY row_number() OVER (PARTITION BY name ORDER BY parts DESC, seq) = 1),
archives AS (
  SELECT tag, a.name AS asset, max(a.created_at) AS uploaded FROM (SELECT tag, unnest(assets) AS a FROM release_assets) GROUP BY ALL
),
installs AS (
  SELECT concat(e.crate, '-', coalesce(e.version, l.vers)) AS tag, e.target, e.ts, e.status = 'installed-from-tarball' AS served
  FROM install_events e LEFT JOIN latest l ON l.name = e.crate
  WHERE e.status IN ('installed-from-tarball', 'built-from-source', 'no-fallback', 'cargo-install-failed', 'other-error', 'not-found')
    AND e.crate IS NOT NULL AND e.target IS NOT NULL AND coalesce(e.version, l.vers) IS NOT NULL
),
placed AS (
  SELECT CASE WHEN (tag, concat(tag, '-', target, '.tar.gz')) IN (SELECT (tag, asset) FROM archives) THEN tag ELSE concat(tag, '-', target) END AS tag,
    concat(tag, '-', target, '.tar.gz') AS asset, ts, served
  FROM installs
)
SELECT tag, asset, uploaded, count(*) FILTER (served) AS served, count(*) FILTER (NOT served) AS missed,
  max(ts) FILTER (NOT served) AS last_missed, count(*) FILTER (NOT served) / count(*) AS miss_share
FROM placed JOIN archives USING (tag, asset)
WHERE ts > uploaded
GROUP BY ALL
HAVING missed > 0

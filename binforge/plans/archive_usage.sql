WITH stable AS (
  SELECT name, vers, seq, string_split(split_part(vers, '+', 1), '.')::BIGINT[] AS parts
  FROM version_index
  WHERE name <> '' AND NOT yanked AND regexp_full_match(split_part(vers, '+', 1), '[0-9]+\.[0-9]+\.[0-9]+')
),
latest AS (SELECT name, vers FROM stable QUALIFY row_number() OVER (PARTITION BY name ORDER BY parts DESC, seq) = 1),
archives AS (
  SELECT tag, a.name AS asset, max(a.size) AS size FROM (SELECT tag, unnest(assets) AS a FROM release_assets)
  WHERE a.name LIKE '%.tar.gz' GROUP BY ALL
),
installs AS (
  SELECT concat(e.crate, '-', coalesce(e.version, l.vers)) AS tag, e.target, e.ts
  FROM install_events e LEFT JOIN latest l ON l.name = e.crate
  WHERE e.status = 'installed-from-tarball' AND e.crate IS NOT NULL AND e.target IS NOT NULL AND coalesce(e.version, l.vers) IS NOT NULL
),
served AS (
  SELECT CASE WHEN (tag, concat(tag, '-', target, '.tar.gz')) IN (SELECT (tag, asset) FROM archives) THEN tag ELSE concat(tag, '-', target) END AS tag,
    concat(tag, '-', target, '.tar.gz') AS asset, ts
  FROM installs
)
SELECT a.tag, a.asset, a.size, count(s.ts) AS installs, max(s.ts) AS last_used
FROM archives a LEFT JOIN served s ON s.tag = a.tag AND s.asset = a.asset
GROUP BY ALL

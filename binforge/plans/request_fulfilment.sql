WITH stable AS (
  SELECT name, vers, seq, string_split(split_part(vers, '+', 1), '.')::BIGINT[] AS parts
  FROM version_index
  WHERE name <> '' AND NOT yanked AND regexp_full_match(split_part(vers, '+', 1), '[0-9]+\.[0-9]+\.[0-9]+')
),
latest AS (SELECT name, vers FROM stable QUALIFY row_number() OVER (PARTITION BY name ORDER BY parts DESC, seq) = 1),
resolved AS (
  SELECT e.target, e.crate, coalesce(e.version, l.vers) AS version, e.ts
  FROM install_events e LEFT JOIN latest l ON l.name = e.crate
  WHERE e.status IN ('built-from-source', 'not-found')
    AND e.target IN ('x86_64-apple-darwin', 'aarch64-apple-darwin', 'x86_64-unknown-linux-gnu', 'x86_64-unknown-linux-musl',
      'x86_64-pc-windows-msvc', 'aarch64-pc-windows-msvc', 'aarch64-unknown-linux-gnu', 'aarch64-unknown-linux-musl',
      'armv7-unknown-linux-musleabihf', 'armv7-unknown-linux-gnueabihf')
    AND (e.crate, coalesce(e.version, l.vers)) IN (SELECT (name, vers) FROM stable)
),
waits AS (SELECT target, crate, version, count(*) AS requests, min(ts) AS first_request FROM resolved GROUP BY ALL),
uploads AS (SELECT tag, a.name AS asset, a.created_at AS created_at FROM (SELECT tag, unnest(assets) AS a FROM release_assets)),
published AS (
  SELECT w.*, (
    SELECT min(u.created_at) FROM uploads u
    WHERE u.asset = concat(w.crate, '-', w.version, '-', w.target, '.tar.gz')
      AND (u.tag = concat(w.crate, '-', w.version) OR u.tag = concat(w.crate, '-', w.version, '-', w.target))
  ) AS published
  FROM waits w
)
SELECT target, crate, version, requests, first_request, published,
  CASE WHEN published IS NULL THEN 'open' WHEN published <= first_request THEN 'available' ELSE 'built' END AS outcome,
  CASE WHEN published > first_request THEN (epoch_us(published) - epoch_us(first_request)) // 1000000 END AS wait_seconds
FROM published

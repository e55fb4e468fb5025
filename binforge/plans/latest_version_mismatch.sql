WITH stable AS (
  SELECT name, vers, seq, string_split(split_part(vers, '+', 1), '.')::BIGINT[] AS parts
  FROM version_index
  WHERE name <> '' AND NOT yanked AND regexp_full_match(split_part(vers, '+', 1), '[0-9]+\.[0-9]+\.[0-9]+')
),
latest AS (SELECT name, vers FROM stable QUALIFY row_number() OVER (PARTITION BY name ORDER BY parts DESC, seq) = 1),
documents AS (
  SELECT package, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.crate.max_stable_version') = 'VARCHAR'
    THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.crate.max_stable_version') END AS declared
  FROM registry_documents
),
archives AS (
  SELECT tag, count(DISTINCT asset) AS n FROM (SELECT tag, unnest(assets).name AS asset FROM release_assets)
  WHERE asset IN (SELECT concat(tag, '-', t, '.tar.gz') FROM (SELECT unnest(['x86_64-apple-darwin', 'aarch64-apple-darwin',
    'x86_64-unknown-linux-gnu', 'x86_64-unknown-linux-musl', 'x86_64-pc-windows-msvc', 'aarch64-pc-windows-msvc',
    'aarch64-unknown-linux-gnu', 'aarch64-unknown-linux-musl', 'armv7-unknown-linux-musleabihf', 'armv7-unknown-linux-gnueabihf']) AS t))
  GROUP BY tag
)
SELECT coalesce(d.package, l.name) AS crate, d.declared, l.vers AS planned,
  CASE WHEN d.package IS NULL THEN 'missing' WHEN d.declared IS NULL THEN 'bad' ELSE 'ok' END AS document,
  coalesce(a.n, 0) AS declared_archives, coalesce(b.n, 0) AS planned_archives
FROM documents d FULL JOIN latest l ON l.name = d.package
LEFT JOIN archives a ON a.tag = coalesce(d.package, l.name) || '-' || d.declared
LEFT JOIN archives b ON b.tag = coalesce(d.package, l.name) || '-' || l.vers
WHERE d.declared IS DISTINCT FROM l.vers

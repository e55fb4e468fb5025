WITH targets AS (SELECT * FROM (VALUES ('x86_64-apple-darwin'), ('aarch64-apple-darwin'), ('x86_64-unknown-linux-gnu'), ('x86_64-unknown-linux-musl'), ('x86_64-pc-windows-msvc'), ('aarch64-pc-windows-msvc'), ('aarch64-unknown-linux-gnu'), ('aarch64-unknown-linux-musl'), ('armv7-unknown-linux-musleabihf'), ('armv7-unknown-linux-gnueabihf')) AS v(target)),
stable AS (
  SELECT name, vers, seq, string_split(split_part(vers, '+', 1), '.')::BIGINT[] AS parts
  FROM version_index
  WHERE name <> '' AND NOT yanked AND regexp_full_match(split_part(vers, '+', 1), '[0-9]+\.[0-9]+\.[0-9]+')
),
latest AS (SELECT name, vers FROM stable QUALIFY row_number() OVER (PARTITION BY name ORDER BY parts DESC, seq) = 1),
archives AS (SELECT tag, a.name AS asset, max(a.size) AS size FROM (SELECT tag, unnest(assets) AS a FROM release_assets) GROUP BY ALL),
wanted AS (SELECT name, vers, seq, parts, target, concat(name, '-', vers) AS build, concat(name, '-', vers, '-', target, '.tar.gz') AS asset FROM stable, targets),
published AS (
  SELECT w.*, a.tag, a.size FROM wanted w JOIN archives a ON a.tag = w.build AND a.asset = w.asset
  UNION ALL
  SELECT w.*, a.tag, a.size FROM wanted w JOIN archives a ON a.tag = concat(w.build, '-', w.target) AND a.asset = w.asset
  WHERE (w.build, w.asset) NOT IN (SELECT (tag, asset) FROM archives)
),
newest AS (SELECT * FROM published QUALIFY row_number() OVER (PARTITION BY name, target ORDER BY parts DESC, seq) = 1),
entries AS (
  SELECT package, version, target, e.key AS entry, e.value -> '$.bins' AS bins
  FROM install_manifests m, json_each(CASE WHEN json_valid(manifest) THEN manifest::JSON -> '$.installs' END) e
),
own AS (
  SELECT package, version, target, bool_or(json_type(bins) IS DISTINCT FROM 'ARRAY') AS bad,
    list_sort(list_distinct(flatten(list(CASE WHEN json_type(bins) = 'ARRAY' THEN bins::VARCHAR[] END)))) AS binaries
  FROM entries WHERE starts_with(entry, concat(package, ' ')) GROUP BY ALL
),
manifests AS (
  SELECT m.package, m.version, m.target,
    CASE WHEN json_valid(manifest) AND json_type(CASE WHEN json_valid(manifest) THEN manifest::JSON END, '$.installs') = 'OBJECT' AND bad IS NOT true
      THEN coalesce(binaries, []) END AS binaries
  FROM install_manifests m LEFT JOIN own USING (package, version, target)
)
SELECT n.name AS crate, n.target, n.vers AS version, n.vers = l.vers AS latest,
  concat('https://downloads.example.test/releases/download/', n.tag, '/', n.asset) AS url, n.size, m.binaries
FROM newest n JOIN latest l ON l.name = n.name
LEFT JOIN manifests m ON m.package = n.name AND m.version = n.vers AND m.target = n.target

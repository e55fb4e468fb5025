WITH targets AS (SELECT * FROM (VALUES ('x86_64-apple-darwin'), ('aarch64-apple-darwin'), ('x86_64-unknown-linux-gnu'), ('x86_64-unknown-linux-musl'), ('x86_64-pc-windows-msvc'), ('aarch64-pc-windows-msvc'), ('aarch64-unknown-linux-gnu'), ('aarch64-unknown-linux-musl'), ('armv7-unknown-linux-musleabihf'), ('armv7-unknown-linux-gnueabihf')) AS v(target)),
per AS (
  SELECT target, COUNT(*) AS events, COUNT(status) AS with_status,
    COUNT(*) FILTER (WHERE status = 'installed-from-tarball') AS from_archive,
    COUNT(*) FILTER (WHERE status = 'built-from-source') AS from_source
  FROM install_events GROUP BY target
)
SELECT t.target, COALESCE(p.events, 0) AS events, COALESCE(p.with_status, 0) AS with_status,
  COALESCE(p.from_archive, 0) AS from_archive, COALESCE(p.from_source, 0) AS from_source,
  CASE WHEN COALESCE(p.with_status, 0) > 0 THEN p.from_archive / p.with_status END AS archive_share
FROM targets t LEFT JOIN per p ON p.target = t.target

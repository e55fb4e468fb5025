WITH defaults AS (
  SELECT c.id AS crate_id, c.name AS crate, dv.version_id, v.num, v.yanked, v.bin_names
  FROM crates c
  JOIN default_versions dv ON dv.crate_id = c.id
  JOIN crate_versions v ON v.crate_id = dv.crate_id AND v.id = dv.version_id
)
SELECT d.crate_id, d.crate, cd.downloads, d.version_id, d.num, d.yanked, d.bin_names
FROM defaults d JOIN crate_downloads cd ON cd.crate_id = d.crate_id

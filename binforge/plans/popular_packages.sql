WITH defaults AS (
  SELECT c.id AS crate_id, c.name AS crate, dv.version_id, v.num, v.yanked, v.bin_names
  FROM crates c
  JOIN default_versions dv ON dv.crate_id = c.id
  JOIN crate_versions v ON v.crate_id = dv.crate_id AND v.id = dv.version_id
),
popular AS (
  SELECT d.crate FROM defaults d JOIN crate_downloads cd ON cd.crate_id = d.crate_id
  WHERE d.bin_names IS NOT NULL AND d.bin_names <> '{}' AND d.yanked = 'f' AND cd.downloads > 200000
)
SELECT crate FROM popular

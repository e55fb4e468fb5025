WITH listed AS (
  SELECT DISTINCT trim(line, chr(32) || chr(9) || chr(13) || chr(10)) AS crate FROM curated_list
),
packages AS (
  SELECT c.name AS crate, CASE
    WHEN v.id IS NULL OR d.crate_id IS NULL THEN 2
    WHEN v.bin_names IS NULL OR v.bin_names = '{}' THEN 3
    WHEN v.yanked IS DISTINCT FROM 'f' THEN 4
    WHEN d.downloads > 200000 THEN 6 ELSE 5 END AS step
  FROM crates c
  LEFT JOIN default_versions dv ON dv.crate_id = c.id
  LEFT JOIN crate_versions v ON v.id = dv.version_id AND v.crate_id = c.id
  LEFT JOIN crate_downloads d ON d.crate_id = c.id
),
best AS (SELECT crate, max(step) AS step FROM packages GROUP BY crate)
SELECT l.crate, ['unknown', 'incomplete', 'no binaries', 'yanked', 'few downloads'][coalesce(b.step, 1)] AS reason
FROM listed l LEFT JOIN best b USING (crate)
WHERE l.crate <> '' AND l.crate NOT LIKE '#%' AND coalesce(b.step, 1) < 6
UNION ALL
SELECT crate, 'not listed' FROM best WHERE step = 6 AND crate NOT IN (SELECT crate FROM listed WHERE crate IS NOT NULL)

WITH defaults AS (
  SELECT c.id AS crate_id, c.name AS crate, dv.version_id, v.num, v.yanked, v.bin_names
  FROM crates c
  JOIN default_versions dv ON dv.crate_id = c.id
  JOIN crate_versions v ON v.crate_id = dv.crate_id AND v.id = dv.version_id
),
tokens AS (
  SELECT crate, yanked, unnest(regexp_extract_all(regexp_replace(regexp_replace(bin_names, '^\{', ''), '\}$', ''),
    '"(?:[^"\\]|\\.)*"|[^,"]+')) AS tok
  FROM defaults WHERE bin_names IS NOT NULL
)
SELECT DISTINCT crate,
  CASE WHEN starts_with(tok, '"') THEN regexp_replace(regexp_extract(tok, '^"(.*)"$', 1), '\\(.)', '\1', 'g') ELSE tok END AS bin_name,
  yanked
FROM tokens

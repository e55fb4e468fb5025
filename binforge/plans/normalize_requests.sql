WITH norm AS (
  SELECT request_id, split_part(spec, '@', 1) AS crate,
    COALESCE(version_override, CASE WHEN position('@' IN spec) > 0 THEN substr(spec, position('@' IN spec) + 1) END) AS version,
    CASE WHEN target IS NOT NULL THEN target
      WHEN len(string_split(host_triple, '-')) >= 3 THEN
        string_split(host_triple, '-')[1] || '-' ||
        CASE WHEN string_split(host_triple, '-')[3] = 'linux' THEN 'unknown' ELSE string_split(host_triple, '-')[2] END
        || '-' || array_to_string(string_split(host_triple, '-')[3:], '-')
    END AS target,
    CASE WHEN target IS NULL AND NOT COALESCE(len(string_split(host_triple, '-')) >= 3, false) THEN 'invalid host triple' END AS error
  FROM install_requests
)
SELECT request_id, crate, version, target, error FROM norm

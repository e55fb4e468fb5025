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
),
st AS (SELECT request_id, fallback, CASE WHEN primary_error IS NULL THEN 'installed-from-tarball'
    WHEN NOT COALESCE(contains(primary_error, 'The requested URL returned error: 404'), false) THEN 'other-error'
    WHEN legacy_error IS NULL THEN 'installed-from-tarball'
    WHEN NOT COALESCE(contains(legacy_error, 'The requested URL returned error: 404'), false) THEN 'other-error'
    WHEN NOT COALESCE(fallback, false) THEN 'no-fallback'
    WHEN COALESCE(source_build_ok, false) THEN 'built-from-source'
    ELSE 'cargo-install-failed' END AS status FROM install_requests)
SELECT n.target, s.status, COUNT(*) AS requests, COUNT(*) FILTER (WHERE s.fallback) AS with_fallback
FROM norm n JOIN st s ON s.request_id = n.request_id GROUP BY n.target, s.status

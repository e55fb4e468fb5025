SELECT request_id, CASE WHEN primary_error IS NULL THEN 'installed-from-tarball'
    WHEN NOT COALESCE(contains(primary_error, 'The requested URL returned error: 404'), false) THEN 'other-error'
    WHEN legacy_error IS NULL THEN 'installed-from-tarball'
    WHEN NOT COALESCE(contains(legacy_error, 'The requested URL returned error: 404'), false) THEN 'other-error'
    WHEN NOT COALESCE(fallback, false) THEN 'no-fallback'
    WHEN COALESCE(source_build_ok, false) THEN 'built-from-source'
    ELSE 'cargo-install-failed' END AS status FROM install_requests

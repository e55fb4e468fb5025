SELECT DISTINCT crate, target, version, status FROM install_events WHERE ts >= TIMESTAMPTZ '2026-11-30 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00'

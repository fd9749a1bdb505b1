SELECT * REPLACE (checked_at::TIMESTAMP AS checked_at) FROM data_quality_log
WHERE coalesce(checked_at >= TIMESTAMPTZ '2024-06-01 12:00:00+00', true)

SELECT study_id, CAST(count(*) FILTER (WHERE coalesce(lower(serious) IN ('true', '1', 'yes', 'y', 'serious'), false)) AS BIGINT) AS serious_ae_count
FROM adverse_events WHERE study_id IS NOT NULL GROUP BY study_id

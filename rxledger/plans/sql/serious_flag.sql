SELECT _ord, study_id, coalesce(lower(serious) IN ('true', '1', 'yes', 'y', 'serious'), false) AS is_serious FROM adverse_events

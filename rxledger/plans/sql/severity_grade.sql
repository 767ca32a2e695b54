SELECT _ord, study_id, CASE WHEN regexp_full_match(CAST(severity AS VARCHAR), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(severity AS DOUBLE) END AS severity_grade FROM adverse_events

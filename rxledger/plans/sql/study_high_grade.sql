SELECT study_id, bool_or(g >= 3) AS has_high_grade
FROM (SELECT study_id, CASE WHEN regexp_full_match(CAST(severity AS VARCHAR), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(severity AS DOUBLE) END AS g FROM adverse_events WHERE study_id IS NOT NULL) GROUP BY study_id

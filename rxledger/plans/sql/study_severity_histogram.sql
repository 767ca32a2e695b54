WITH g AS (SELECT study_id, CAST(trunc(CASE WHEN regexp_full_match(CAST(severity AS VARCHAR), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(severity AS DOUBLE) END) AS BIGINT) AS gi FROM adverse_events WHERE study_id IS NOT NULL),
counts AS (SELECT study_id, gi, count(*) AS n FROM g WHERE gi IS NOT NULL GROUP BY ALL),
hist AS (SELECT study_id, CAST(to_json(map(list('grade_' || gi ORDER BY gi), list(n ORDER BY gi))) AS VARCHAR) AS h FROM counts GROUP BY study_id)
SELECT ids.study_id, hist.h AS severity_grades FROM (SELECT DISTINCT study_id FROM g) ids LEFT JOIN hist USING (study_id)

WITH known AS (SELECT DISTINCT study_id FROM studies WHERE study_id IS NOT NULL)
SELECT 'drugs' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE study_id IS NULL) AS BIGINT) AS null_study_rows,
  CAST(count(DISTINCT study_id) AS BIGINT) AS distinct_studies,
  CAST(count(*) FILTER (WHERE study_id IS NOT NULL AND study_id NOT IN (SELECT study_id FROM known)) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT study_id) FILTER (WHERE study_id IS NOT NULL AND study_id NOT IN (SELECT study_id FROM known)) AS BIGINT) AS orphan_studies
FROM drugs
UNION ALL
SELECT 'conditions' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE study_id IS NULL) AS BIGINT) AS null_study_rows,
  CAST(count(DISTINCT study_id) AS BIGINT) AS distinct_studies,
  CAST(count(*) FILTER (WHERE study_id IS NOT NULL AND study_id NOT IN (SELECT study_id FROM known)) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT study_id) FILTER (WHERE study_id IS NOT NULL AND study_id NOT IN (SELECT study_id FROM known)) AS BIGINT) AS orphan_studies
FROM conditions
UNION ALL
SELECT 'disposition' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE study_id IS NULL) AS BIGINT) AS null_study_rows,
  CAST(count(DISTINCT study_id) AS BIGINT) AS distinct_studies,
  CAST(count(*) FILTER (WHERE study_id IS NOT NULL AND study_id NOT IN (SELECT study_id FROM known)) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT study_id) FILTER (WHERE study_id IS NOT NULL AND study_id NOT IN (SELECT study_id FROM known)) AS BIGINT) AS orphan_studies
FROM disposition
UNION ALL
SELECT 'relations' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE study_id IS NULL) AS BIGINT) AS null_study_rows,
  CAST(count(DISTINCT study_id) AS BIGINT) AS distinct_studies,
  CAST(count(*) FILTER (WHERE study_id IS NOT NULL AND study_id NOT IN (SELECT study_id FROM known)) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT study_id) FILTER (WHERE study_id IS NOT NULL AND study_id NOT IN (SELECT study_id FROM known)) AS BIGINT) AS orphan_studies
FROM relations
UNION ALL
SELECT 'adverse_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE study_id IS NULL) AS BIGINT) AS null_study_rows,
  CAST(count(DISTINCT study_id) AS BIGINT) AS distinct_studies,
  CAST(count(*) FILTER (WHERE study_id IS NOT NULL AND study_id NOT IN (SELECT study_id FROM known)) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT study_id) FILTER (WHERE study_id IS NOT NULL AND study_id NOT IN (SELECT study_id FROM known)) AS BIGINT) AS orphan_studies
FROM adverse_events

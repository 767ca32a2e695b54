WITH v AS (SELECT study_id, phase, status, minimum_age, maximum_age, gender, enrollment, start_year, title, brief_summary, study_type, sponsor_type, last_update, min(_ord) AS fo FROM studies WHERE study_id IS NOT NULL GROUP BY study_id, phase, status, minimum_age, maximum_age, gender, enrollment, start_year, title, brief_summary, study_type, sponsor_type, last_update)
SELECT study_id,
  CAST(row_number() OVER w AS INTEGER) AS version_no, status, phase,
  last_update AS valid_from, lead(last_update) OVER w AS valid_to, lead(fo) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY study_id ORDER BY last_update, fo)

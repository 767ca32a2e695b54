WITH v AS (SELECT study_id, phase, status, minimum_age, maximum_age, gender, enrollment, start_year, title, brief_summary, study_type, sponsor_type, last_update, min(_ord) AS fo FROM studies WHERE study_id IS NOT NULL GROUP BY study_id, phase, status, minimum_age, maximum_age, gender, enrollment, start_year, title, brief_summary, study_type, sponsor_type, last_update),
n AS (SELECT *, row_number() OVER w AS version_no, lag(phase) OVER w AS prev_phase, lag(status) OVER w AS prev_status, lag(minimum_age) OVER w AS prev_minimum_age, lag(maximum_age) OVER w AS prev_maximum_age, lag(gender) OVER w AS prev_gender, lag(enrollment) OVER w AS prev_enrollment, lag(start_year) OVER w AS prev_start_year, lag(title) OVER w AS prev_title, lag(brief_summary) OVER w AS prev_brief_summary, lag(study_type) OVER w AS prev_study_type, lag(sponsor_type) OVER w AS prev_sponsor_type
      FROM v WINDOW w AS (PARTITION BY study_id ORDER BY last_update, fo))
SELECT study_id, CAST(version_no AS INTEGER) AS version_no, last_update AS changed_at,
  concat_ws(', ', CASE WHEN phase IS DISTINCT FROM prev_phase THEN 'phase' END, CASE WHEN status IS DISTINCT FROM prev_status THEN 'status' END, CASE WHEN minimum_age IS DISTINCT FROM prev_minimum_age THEN 'minimum_age' END, CASE WHEN maximum_age IS DISTINCT FROM prev_maximum_age THEN 'maximum_age' END, CASE WHEN gender IS DISTINCT FROM prev_gender THEN 'gender' END, CASE WHEN enrollment IS DISTINCT FROM prev_enrollment THEN 'enrollment' END, CASE WHEN start_year IS DISTINCT FROM prev_start_year THEN 'start_year' END, CASE WHEN title IS DISTINCT FROM prev_title THEN 'title' END, CASE WHEN brief_summary IS DISTINCT FROM prev_brief_summary THEN 'brief_summary' END, CASE WHEN study_type IS DISTINCT FROM prev_study_type THEN 'study_type' END, CASE WHEN sponsor_type IS DISTINCT FROM prev_sponsor_type THEN 'sponsor_type' END) AS changed_fields
FROM n WHERE version_no > 1

WITH f AS (SELECT * FROM studies WHERE study_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY _ord) = 1)
SELECT start_year, study_type, CAST(count(*) AS BIGINT) AS num_studies,
  CAST(count(*) FILTER (WHERE status IN ('TERMINATED', 'WITHDRAWN')) AS BIGINT) AS num_stopped
FROM f GROUP BY 1, 2

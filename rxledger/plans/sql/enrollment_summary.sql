WITH f AS (SELECT * FROM studies WHERE study_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY _ord) = 1), s AS (SELECT CASE WHEN regexp_full_match(CAST(enrollment AS VARCHAR), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(enrollment AS DOUBLE) END AS s FROM f)
SELECT CAST(count(*) AS BIGINT) AS num_studies, CAST(count(s) AS BIGINT) AS studies_with_size,
  median(s) AS median_sample_size, max(s) AS max_sample_size,
  CAST(count(*) FILTER (WHERE s > 1000000) AS BIGINT) AS over_million
FROM s

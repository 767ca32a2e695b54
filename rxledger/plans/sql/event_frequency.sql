WITH r AS (SELECT _ord, study_id, CAST(num_affected AS DOUBLE) AS a, CASE WHEN regexp_full_match(CAST(num_at_risk AS VARCHAR), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(num_at_risk AS DOUBLE) END AS r FROM adverse_events)
SELECT _ord, study_id,
  CASE WHEN a IS NULL OR r IS NULL THEN NULL
       WHEN r = 0 THEN CASE WHEN a > 0 THEN 100.0 END
       ELSE least(round_even(a / r * 100.0 * 100.0, 0) / 100.0, 100.0) END AS frequency_pct
FROM r

WITH d0 AS (SELECT *, array_to_string(list_transform(regexp_extract_all(trim(drug_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS tc FROM drugs),
d AS (SELECT * EXCLUDE (drug_name, tc), CASE WHEN tc IN ('Nan', 'Placebo', 'Not Specified', 'Unknown', 'Other', 'Na', 'None', 'N/A') THEN NULL ELSE tc END AS drug_name, drug_name AS raw_name FROM d0), ds AS (SELECT DISTINCT study_id, drug_name FROM d WHERE drug_name IS NOT NULL AND study_id IS NOT NULL),
ev AS (SELECT study_id, nullif(array_to_string(list_transform(regexp_extract_all(lower(trim(adverse_event_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), ''), 'Nan') AS event_name, CAST(num_affected AS DOUBLE) AS a,
       CASE WHEN regexp_full_match(CAST(num_at_risk AS VARCHAR), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(num_at_risk AS DOUBLE) END AS r FROM adverse_events WHERE study_id IS NOT NULL)
SELECT drug_name, event_name, CAST(count(DISTINCT ev.study_id) AS BIGINT) AS num_studies, CAST(count(*) AS BIGINT) AS event_rows,
  CAST(coalesce(sum(a), 0) AS BIGINT) AS affected_total,
  CASE WHEN count(*) FILTER (WHERE a IS NOT NULL AND r > 0) > 0
       THEN 100.0 * sum(a) FILTER (WHERE a IS NOT NULL AND r > 0) / sum(r) FILTER (WHERE a IS NOT NULL AND r > 0) END AS pooled_pct
FROM ds JOIN ev USING (study_id) WHERE event_name IS NOT NULL GROUP BY 1, 2

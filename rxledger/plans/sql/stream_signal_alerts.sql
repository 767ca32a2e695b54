WITH d0 AS (SELECT *, array_to_string(list_transform(regexp_extract_all(trim(drug_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS tc FROM drugs),
d AS (SELECT * EXCLUDE (drug_name, tc), CASE WHEN tc IN ('Nan', 'Placebo', 'Not Specified', 'Unknown', 'Other', 'Na', 'None', 'N/A') THEN NULL ELSE tc END AS drug_name, drug_name AS raw_name FROM d0),
ds AS (SELECT DISTINCT study_id, drug_name FROM d WHERE drug_name <> '' AND study_id IS NOT NULL),
e AS (SELECT study_id, _ord, posted_at, nullif(array_to_string(list_transform(regexp_extract_all(lower(trim(adverse_event_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), ''), 'Nan') AS event_name FROM adverse_events),
r AS (SELECT drug_name, event_name, study_id, min(_ord) AS o, arg_min(posted_at, _ord) AS p FROM e JOIN ds USING (study_id) WHERE event_name <> '' GROUP BY 1, 2, 3)
SELECT drug_name, event_name, o AS alert_ord, study_id AS alert_study_id, p AS alert_posted_at FROM r
QUALIFY row_number() OVER (PARTITION BY drug_name, event_name ORDER BY o) = 3

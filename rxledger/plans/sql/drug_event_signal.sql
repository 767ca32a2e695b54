WITH d0 AS (SELECT *, array_to_string(list_transform(regexp_extract_all(trim(drug_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS tc FROM drugs),
d AS (SELECT * EXCLUDE (drug_name, tc), CASE WHEN tc IN ('Nan', 'Placebo', 'Not Specified', 'Unknown', 'Other', 'Na', 'None', 'N/A') THEN NULL ELSE tc END AS drug_name, drug_name AS raw_name FROM d0), ds AS (SELECT DISTINCT study_id, drug_name FROM d WHERE drug_name IS NOT NULL AND study_id IS NOT NULL),
es AS (SELECT DISTINCT study_id, nullif(array_to_string(list_transform(regexp_extract_all(lower(trim(adverse_event_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), ''), 'Nan') AS event_name FROM adverse_events WHERE study_id IS NOT NULL),
es2 AS (SELECT * FROM es WHERE event_name IS NOT NULL),
u AS (SELECT study_id FROM ds INTERSECT SELECT study_id FROM es2),
n AS (SELECT count(*) AS n FROM u),
dsu AS (SELECT * FROM ds WHERE study_id IN (SELECT study_id FROM u)),
esu AS (SELECT * FROM es2 WHERE study_id IN (SELECT study_id FROM u)),
dsz AS (SELECT drug_name, count(*) AS dn FROM dsu GROUP BY 1),
esz AS (SELECT event_name, count(*) AS en FROM esu GROUP BY 1),
a AS (SELECT drug_name, event_name, count(*) AS a FROM dsu JOIN esu USING (study_id) GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT drug_name, event_name, CAST(a AS BIGINT) AS a_studies, CAST(dn AS BIGINT) AS drug_studies, CAST(en AS BIGINT) AS event_studies,
  CASE WHEN en = a OR n.n = dn THEN NULL ELSE (CAST(a AS DOUBLE) / dn) / (CAST(en - a AS DOUBLE) / (n.n - dn)) END AS prr
FROM a JOIN dsz USING (drug_name) JOIN esz USING (event_name) CROSS JOIN n

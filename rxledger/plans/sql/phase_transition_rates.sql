WITH d0 AS (SELECT *, array_to_string(list_transform(regexp_extract_all(trim(drug_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS tc FROM drugs),
d AS (SELECT * EXCLUDE (drug_name, tc), CASE WHEN tc IN ('Nan', 'Placebo', 'Not Specified', 'Unknown', 'Other', 'Na', 'None', 'N/A') THEN NULL ELSE tc END AS drug_name, drug_name AS raw_name FROM d0),
f AS (SELECT * FROM studies QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY _ord) = 1),
s AS (SELECT study_id, start_year, list_position(['Early I', 'I', 'I/II', 'II', 'II/III', 'III', 'IV'], CASE phase WHEN 'PHASE1' THEN 'I' WHEN 'PHASE2' THEN 'II' WHEN 'PHASE3' THEN 'III' WHEN 'PHASE4' THEN 'IV' WHEN 'PHASE1/PHASE2' THEN 'I/II'
    WHEN 'PHASE2/PHASE3' THEN 'II/III' WHEN 'EARLY_PHASE1' THEN 'Early I' WHEN 'Phase 1' THEN 'I' WHEN 'Phase 2' THEN 'II' WHEN 'Phase 3' THEN 'III'
    WHEN 'Phase 4' THEN 'IV' WHEN 'Phase 1/Phase 2' THEN 'I/II' WHEN 'Phase 2/Phase 3' THEN 'II/III' WHEN 'Early Phase 1' THEN 'Early I' ELSE phase END) AS r FROM f),
a AS (SELECT drug_name, r, start_year FROM d JOIN s USING (study_id) WHERE drug_name <> '' AND r > 0 AND start_year IS NOT NULL),
n AS (SELECT drug_name, r, min(start_year) AS y FROM a GROUP BY 1, 2),
w AS (SELECT n.*, (SELECT min(a.start_year) FROM a WHERE a.drug_name = n.drug_name AND a.r > n.r AND a.start_year >= n.y) - n.y AS wait FROM n)
SELECT ['Early I', 'I', 'I/II', 'II', 'II/III', 'III', 'IV'][r] AS trial_phase, y AS entry_year, count(*) AS drugs_entered, count(wait) AS drugs_advanced,
  count(wait) / count(*) AS advance_rate, median(wait) AS median_years
FROM w GROUP BY r, y

WITH d0 AS (SELECT *, array_to_string(list_transform(regexp_extract_all(trim(drug_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS tc FROM drugs),
d AS (SELECT * EXCLUDE (drug_name, tc), CASE WHEN tc IN ('Nan', 'Placebo', 'Not Specified', 'Unknown', 'Other', 'Na', 'None', 'N/A') THEN NULL ELSE tc END AS drug_name, drug_name AS raw_name FROM d0), f AS (SELECT * FROM studies WHERE study_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY _ord) = 1),
ph AS (SELECT study_id, CASE CASE phase WHEN 'PHASE1' THEN 'I' WHEN 'PHASE2' THEN 'II' WHEN 'PHASE3' THEN 'III' WHEN 'PHASE4' THEN 'IV' WHEN 'PHASE1/PHASE2' THEN 'I/II' WHEN 'PHASE2/PHASE3' THEN 'II/III' WHEN 'EARLY_PHASE1' THEN 'Early I' WHEN 'Phase 1' THEN 'I' WHEN 'Phase 2' THEN 'II' WHEN 'Phase 3' THEN 'III' WHEN 'Phase 4' THEN 'IV' WHEN 'Phase 1/Phase 2' THEN 'I/II' WHEN 'Phase 2/Phase 3' THEN 'II/III' WHEN 'Early Phase 1' THEN 'Early I' ELSE phase END WHEN 'Early I' THEN 1 WHEN 'I' THEN 2 WHEN 'I/II' THEN 3 WHEN 'II' THEN 4 WHEN 'II/III' THEN 5 WHEN 'III' THEN 6 WHEN 'IV' THEN 7 END AS r FROM f)
SELECT drug_name, CASE max(r) WHEN 1 THEN 'Early I' WHEN 2 THEN 'I' WHEN 3 THEN 'I/II' WHEN 4 THEN 'II' WHEN 5 THEN 'II/III' WHEN 6 THEN 'III' WHEN 7 THEN 'IV' END AS max_phase,
  CAST(count(DISTINCT CASE WHEN r IS NOT NULL THEN d.study_id END) AS BIGINT) AS phase_studies
FROM d LEFT JOIN ph USING (study_id) WHERE drug_name IS NOT NULL GROUP BY drug_name

WITH d0 AS (SELECT *, array_to_string(list_transform(regexp_extract_all(trim(drug_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS tc FROM drugs),
d AS (SELECT * EXCLUDE (drug_name, tc), CASE WHEN tc IN ('Nan', 'Placebo', 'Not Specified', 'Unknown', 'Other', 'Na', 'None', 'N/A') THEN NULL ELSE tc END AS drug_name, drug_name AS raw_name FROM d0),
f AS (SELECT * FROM studies QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY _ord) = 1),
t AS (SELECT f.phase, f.status, f.gender FROM d JOIN f USING (study_id) WHERE drug_name IS NOT NULL),
v AS (SELECT 'phase' AS field, phase AS value FROM t
  UNION ALL SELECT 'status', status FROM t
  UNION ALL SELECT 'trial_phase', CASE phase WHEN 'PHASE1' THEN 'I' WHEN 'PHASE2' THEN 'II' WHEN 'PHASE3' THEN 'III' WHEN 'PHASE4' THEN 'IV' WHEN 'PHASE1/PHASE2' THEN 'I/II'
    WHEN 'PHASE2/PHASE3' THEN 'II/III' WHEN 'EARLY_PHASE1' THEN 'Early I' WHEN 'Phase 1' THEN 'I' WHEN 'Phase 2' THEN 'II' WHEN 'Phase 3' THEN 'III'
    WHEN 'Phase 4' THEN 'IV' WHEN 'Phase 1/Phase 2' THEN 'I/II' WHEN 'Phase 2/Phase 3' THEN 'II/III' WHEN 'Early Phase 1' THEN 'Early I' ELSE phase END FROM t
  UNION ALL SELECT 'current_status', CASE status WHEN 'COMPLETED' THEN 'Completed' WHEN 'RECRUITING' THEN 'Recruiting' WHEN 'ACTIVE_NOT_RECRUITING' THEN 'Active, not recruiting' WHEN 'TERMINATED' THEN 'Terminated' WHEN 'WITHDRAWN' THEN 'Withdrawn' WHEN 'SUSPENDED' THEN 'Suspended' WHEN 'NOT_YET_RECRUITING' THEN 'Not yet recruiting' WHEN 'UNKNOWN_STATUS' THEN 'Unknown' WHEN 'ENROLLING_BY_INVITATION' THEN 'Enrolling by invitation' WHEN 'NO_LONGER_AVAILABLE' THEN 'No longer available' WHEN 'TEMPORARILY_NOT_AVAILABLE' THEN 'Temporarily not available' WHEN 'APPROVED_FOR_MARKETING' THEN 'Approved for marketing' WHEN 'AVAILABLE' THEN 'Available' WHEN 'WITHHELD' THEN 'Withheld' ELSE status END FROM t
  UNION ALL SELECT 'sex', CASE gender WHEN 'ALL' THEN 'All' WHEN 'MALE' THEN 'Male' WHEN 'FEMALE' THEN 'Female' ELSE gender END FROM t
  UNION ALL SELECT 'severity_grade', CAST(TRY_CAST(severity AS DOUBLE) AS VARCHAR) FROM adverse_events WHERE regexp_full_match(severity, '[+-]?[0-9]+(\.[0-9]+)?'))
SELECT field, value, count(*) AS row_count FROM v WHERE value IS NOT NULL GROUP BY 1, 2

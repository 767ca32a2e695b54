WITH f AS (SELECT * FROM studies WHERE study_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY _ord) = 1)
SELECT CASE WHEN study_id IS NULL THEN 'unknown' WHEN starts_with(study_id, 'NCT') THEN 'clinicaltrials.gov' WHEN starts_with(study_id, 'EUCTR') THEN 'eu_clinical_trials' WHEN starts_with(study_id, 'JPRN') THEN 'japan_registry' WHEN starts_with(study_id, 'ACTRN') THEN 'australia_nz' WHEN starts_with(study_id, 'ISRCTN') THEN 'isrctn' WHEN starts_with(study_id, 'ChiCTR') THEN 'china_registry' WHEN starts_with(study_id, 'KCT') THEN 'korea_registry' WHEN starts_with(study_id, 'CTRI') THEN 'india_registry' WHEN starts_with(study_id, 'DRKS') THEN 'german_registry' WHEN starts_with(study_id, 'IRCT') THEN 'iran_registry' ELSE 'other' END AS study_source, CASE phase WHEN 'PHASE1' THEN 'I' WHEN 'PHASE2' THEN 'II' WHEN 'PHASE3' THEN 'III' WHEN 'PHASE4' THEN 'IV' WHEN 'PHASE1/PHASE2' THEN 'I/II' WHEN 'PHASE2/PHASE3' THEN 'II/III' WHEN 'EARLY_PHASE1' THEN 'Early I' WHEN 'Phase 1' THEN 'I' WHEN 'Phase 2' THEN 'II' WHEN 'Phase 3' THEN 'III' WHEN 'Phase 4' THEN 'IV' WHEN 'Phase 1/Phase 2' THEN 'I/II' WHEN 'Phase 2/Phase 3' THEN 'II/III' WHEN 'Early Phase 1' THEN 'Early I' ELSE phase END AS trial_phase, CAST(count(*) AS BIGINT) AS num_studies,
  coalesce(sum(CASE WHEN regexp_full_match(CAST(enrollment AS VARCHAR), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(enrollment AS DOUBLE) END), 0.0) AS total_sample_size
FROM f GROUP BY 1, 2

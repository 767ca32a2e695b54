SELECT CASE WHEN study_id IS NULL THEN 'unknown' WHEN starts_with(study_id, 'NCT') THEN 'clinicaltrials.gov' WHEN starts_with(study_id, 'EUCTR') THEN 'eu_clinical_trials' WHEN starts_with(study_id, 'JPRN') THEN 'japan_registry' WHEN starts_with(study_id, 'ACTRN') THEN 'australia_nz' WHEN starts_with(study_id, 'ISRCTN') THEN 'isrctn' WHEN starts_with(study_id, 'ChiCTR') THEN 'china_registry' WHEN starts_with(study_id, 'KCT') THEN 'korea_registry' WHEN starts_with(study_id, 'CTRI') THEN 'india_registry' WHEN starts_with(study_id, 'DRKS') THEN 'german_registry' WHEN starts_with(study_id, 'IRCT') THEN 'iran_registry' ELSE 'other' END AS study_source, CAST(count(*) AS BIGINT) AS num_studies
FROM (SELECT DISTINCT study_id FROM studies WHERE study_id IS NOT NULL) GROUP BY 1

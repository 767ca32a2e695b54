SELECT _ord, study_id, drug_name FROM drugs
WHERE study_id IS NULL OR study_id NOT IN (SELECT study_id FROM studies WHERE study_id IS NOT NULL)

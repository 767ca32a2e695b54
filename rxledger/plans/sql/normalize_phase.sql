SELECT _ord, study_id, CASE phase WHEN 'PHASE1' THEN 'I' WHEN 'PHASE2' THEN 'II' WHEN 'PHASE3' THEN 'III' WHEN 'PHASE4' THEN 'IV' WHEN 'PHASE1/PHASE2' THEN 'I/II' WHEN 'PHASE2/PHASE3' THEN 'II/III' WHEN 'EARLY_PHASE1' THEN 'Early I' WHEN 'Phase 1' THEN 'I' WHEN 'Phase 2' THEN 'II' WHEN 'Phase 3' THEN 'III' WHEN 'Phase 4' THEN 'IV' WHEN 'Phase 1/Phase 2' THEN 'I/II' WHEN 'Phase 2/Phase 3' THEN 'II/III' WHEN 'Early Phase 1' THEN 'Early I' ELSE phase END AS trial_phase FROM studies

WITH q AS (SELECT * FROM disposition WHERE study_id IS NOT NULL AND coalesce(contains(upper(intervention_type), 'DRUG'), false)),
arms AS (SELECT study_id, count(DISTINCT intervention_name) AS n FROM q GROUP BY study_id)
SELECT ids.study_id, CAST(arms.n AS BIGINT) AS num_drug_arms, coalesce(arms.n > 1, false) AS is_combination
FROM (SELECT DISTINCT study_id FROM drugs WHERE study_id IS NOT NULL) ids LEFT JOIN arms USING (study_id)

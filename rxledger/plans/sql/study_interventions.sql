WITH q AS (SELECT * FROM disposition WHERE study_id IS NOT NULL AND coalesce(contains(upper(intervention_type), 'DRUG'), false)),
texts_n AS (SELECT study_id, intervention_name AS v, min(_ord) AS o FROM q WHERE intervention_name IS NOT NULL GROUP BY ALL),
texts_r AS (SELECT * FROM texts_n QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY o) <= 5),
texts AS (SELECT study_id, string_agg(v, ' | ' ORDER BY o) AS s FROM texts_r GROUP BY study_id)
SELECT ids.study_id, coalesce(texts.s, '') AS intervention_descriptions
FROM (SELECT DISTINCT study_id FROM q) ids LEFT JOIN texts USING (study_id)

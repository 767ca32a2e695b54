WITH c AS (SELECT * FROM conditions WHERE study_id IS NOT NULL),
names_n AS (SELECT study_id, condition_name AS v, min(_ord) AS o FROM c WHERE condition_name IS NOT NULL GROUP BY ALL),
names_r AS (SELECT * FROM names_n QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY o) <= 10),
names AS (SELECT study_id, string_agg(v, '; ' ORDER BY o) AS s FROM names_r GROUP BY study_id),
mesh_n AS (SELECT study_id, condition_mesh_id AS v, min(_ord) AS o FROM c WHERE condition_mesh_id IS NOT NULL GROUP BY ALL),
mesh_r AS (SELECT * FROM mesh_n QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY o) <= 10),
mesh AS (SELECT study_id, string_agg(v, '; ' ORDER BY o) AS s FROM mesh_r GROUP BY study_id)
SELECT ids.study_id, coalesce(names.s, '') AS disease_indications, coalesce(mesh.s, '') AS condition_mesh_ids
FROM (SELECT DISTINCT study_id FROM c) ids LEFT JOIN names USING (study_id) LEFT JOIN mesh USING (study_id)

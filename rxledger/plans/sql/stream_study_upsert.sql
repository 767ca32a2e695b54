SELECT * FROM studies WHERE study_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY last_update DESC, _ord DESC) = 1

WITH r AS (SELECT study_id, count(*) AS rc, min(_ord) AS fo FROM studies GROUP BY study_id HAVING count(*) >= 2),
v AS (SELECT study_id, count(*) AS dv FROM (SELECT DISTINCT * EXCLUDE (_ord) FROM studies) GROUP BY study_id)
SELECT study_id, CAST(rc AS BIGINT) AS row_count, CAST(dv AS BIGINT) AS distinct_versions, fo AS first_ord
FROM r JOIN v USING (study_id)

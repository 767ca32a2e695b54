WITH e AS (SELECT study_id, nullif(array_to_string(list_transform(regexp_extract_all(lower(trim(adverse_event_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), ''), 'Nan') AS n, _ord FROM adverse_events WHERE study_id IS NOT NULL),
lists_n AS (SELECT study_id, n AS v, min(_ord) AS o FROM e WHERE n IS NOT NULL GROUP BY ALL),
lists_r AS (SELECT * FROM lists_n QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY o) <= 30),
lists AS (SELECT study_id, string_agg(v, '; ' ORDER BY o) AS s FROM lists_r GROUP BY study_id),
counts AS (SELECT study_id, count(DISTINCT n) AS c FROM e GROUP BY study_id)
SELECT ids.study_id, coalesce(lists.s, '') AS adverse_event_names, CAST(coalesce(counts.c, 0) AS BIGINT) AS ae_count
FROM (SELECT DISTINCT study_id FROM e) ids LEFT JOIN lists USING (study_id) LEFT JOIN counts USING (study_id)

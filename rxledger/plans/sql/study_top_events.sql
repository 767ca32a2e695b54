WITH e AS (SELECT study_id, _ord, nullif(array_to_string(list_transform(regexp_extract_all(lower(trim(adverse_event_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), ''), 'Nan') AS n, CASE WHEN regexp_full_match(CAST(severity AS VARCHAR), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(severity AS DOUBLE) END AS g,
         CAST(num_affected AS DOUBLE) AS a, CASE WHEN regexp_full_match(CAST(num_at_risk AS VARCHAR), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(num_at_risk AS DOUBLE) END AS r FROM adverse_events WHERE study_id IS NOT NULL),
f AS (SELECT study_id, _ord, n, g,
        CASE WHEN a IS NULL OR r IS NULL THEN NULL
             WHEN r = 0 THEN CASE WHEN a > 0 THEN 100.0 END
             ELSE least(round_even(a / r * 100.0 * 100.0, 0) / 100.0, 100.0) END AS p FROM e),
top AS (SELECT * FROM f WHERE p IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY p DESC, _ord) <= 20),
items AS (SELECT study_id, p, _ord,
          '{' || concat_ws(',',
              CASE WHEN n IS NOT NULL THEN '"name":' || CAST(to_json(n) AS VARCHAR) END,
              '"frequency_pct":' || CAST(p AS VARCHAR),
              CASE WHEN g IS NOT NULL THEN '"grade":' || CAST(CAST(trunc(g) AS BIGINT) AS VARCHAR) END) || '}' AS item
          FROM top),
lists AS (SELECT study_id, '[' || string_agg(item, ',' ORDER BY p DESC, _ord) || ']' AS j FROM items GROUP BY study_id)
SELECT ids.study_id, lists.j AS ae_frequency_data
FROM (SELECT DISTINCT study_id FROM adverse_events WHERE study_id IS NOT NULL) ids LEFT JOIN lists USING (study_id)

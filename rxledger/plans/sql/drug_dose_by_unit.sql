WITH d0 AS (SELECT *, array_to_string(list_transform(regexp_extract_all(trim(drug_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS tc FROM drugs),
d AS (SELECT * EXCLUDE (drug_name, tc), CASE WHEN tc IN ('Nan', 'Placebo', 'Not Specified', 'Unknown', 'Other', 'Na', 'None', 'N/A') THEN NULL ELSE tc END AS drug_name, drug_name AS raw_name FROM d0), q AS (SELECT * FROM disposition WHERE study_id IS NOT NULL AND coalesce(contains(upper(intervention_type), 'DRUG'), false)),
texts_n AS (SELECT study_id, intervention_name AS v, min(_ord) AS o FROM q WHERE intervention_name IS NOT NULL GROUP BY ALL),
texts_r AS (SELECT * FROM texts_n QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY o) <= 5),
texts AS (SELECT study_id, string_agg(v, ' | ' ORDER BY o) AS s FROM texts_r GROUP BY study_id),
doses AS (SELECT study_id, TRY_CAST(nullif(regexp_extract(nullif(trim(lower(s), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ''), '([0-9]+\.?[0-9]*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(mg/kg|mg/m2|mg|mcg|µg|ug|g|ml|iu|units|unit|mmol)\b', 1), '') AS DOUBLE) AS a,
                 nullif(regexp_extract(nullif(trim(lower(s), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ''), '([0-9]+\.?[0-9]*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(mg/kg|mg/m2|mg|mcg|µg|ug|g|ml|iu|units|unit|mmol)\b', 2), '') AS u FROM texts)
SELECT drug_name, u AS dose_unit, CAST(count(DISTINCT d.study_id) AS BIGINT) AS num_studies, min(a) AS min_dose, max(a) AS max_dose
FROM d JOIN doses USING (study_id) WHERE drug_name IS NOT NULL AND u IS NOT NULL GROUP BY 1, 2

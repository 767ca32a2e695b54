WITH f AS (SELECT * FROM studies WHERE study_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY _ord) = 1),
b AS (SELECT study_id, trim(minimum_age, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS lo, trim(maximum_age, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS hi, gender, enrollment FROM f)
SELECT study_id,
  nullif(concat_ws(' - ', CASE WHEN lo IN ('', 'nan', 'None', 'N/A') THEN NULL ELSE lo END,
                          CASE WHEN hi IN ('', 'nan', 'None', 'N/A') THEN NULL ELSE hi END), '') AS age_range,
  CASE gender WHEN 'ALL' THEN 'All' WHEN 'MALE' THEN 'Male' WHEN 'FEMALE' THEN 'Female' ELSE gender END AS sex,
  CASE WHEN regexp_full_match(CAST(enrollment AS VARCHAR), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(enrollment AS DOUBLE) END AS sample_size
FROM b

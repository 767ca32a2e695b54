WITH t AS (SELECT _ord, study_id, nullif(trim(lower(intervention_name), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS t FROM disposition)
SELECT _ord, study_id, TRY_CAST(nullif(regexp_extract(t, '([0-9]+\.?[0-9]*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(mg/kg|mg/m2|mg|mcg|µg|ug|g|ml|iu|units|unit|mmol)\b', 1), '') AS DOUBLE) AS dose_amount,
  nullif(regexp_extract(t, '([0-9]+\.?[0-9]*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(mg/kg|mg/m2|mg|mcg|µg|ug|g|ml|iu|units|unit|mmol)\b', 2), '') AS dose_unit
FROM t

WITH t AS (SELECT _ord, study_id, nullif(trim(lower(intervention_name), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS t FROM disposition),
p AS (SELECT _ord, study_id, TRY_CAST(nullif(regexp_extract(t, '([0-9]+\.?[0-9]*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(mg/kg|mg/m2|mg|mcg|µg|ug|g|ml|iu|units|unit|mmol)\b', 1), '') AS DOUBLE) AS amount,
  nullif(regexp_extract(t, '([0-9]+\.?[0-9]*)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*(mg/kg|mg/m2|mg|mcg|µg|ug|g|ml|iu|units|unit|mmol)\b', 2), '') AS unit, CASE WHEN regexp_matches(t, '\b(iv|intravenous|infusion)\b') THEN 'IV' WHEN regexp_matches(t, '\b(oral|po|tablet|capsule|orally)\b') THEN 'Oral' WHEN regexp_matches(t, '\b(sc|subcutaneous|subq|sq)\b') THEN 'Subcutaneous' WHEN regexp_matches(t, '\b(im|intramuscular)\b') THEN 'Intramuscular' WHEN regexp_matches(t, '\b(topical|cream|ointment|transdermal)\b') THEN 'Topical' WHEN regexp_matches(t, '\b(intrathecal|it)\b') THEN 'Intrathecal' WHEN regexp_matches(t, '\b(inhalation|inhaled|nebulized)\b') THEN 'Inhalation' END AS route, CASE WHEN regexp_matches(t, '\b(daily|qd|once daily|once a day|q24h)\b') THEN 'QD (daily)' WHEN regexp_matches(t, '\b(bid|twice daily|2x daily|b\.i\.d)\b') THEN 'BID' WHEN regexp_matches(t, '\b(tid|three times daily|3x daily)\b') THEN 'TID' WHEN regexp_matches(t, '\b(weekly|qw|once weekly|q7d)\b') THEN 'Weekly' WHEN regexp_matches(t, '\b(q2w|every 2 weeks|biweekly|every two weeks|every 14 days)\b') THEN 'Q2W' WHEN regexp_matches(t, '\b(q3w|every 3 weeks|every three weeks|every 21 days)\b') THEN 'Q3W' WHEN regexp_matches(t, '\b(q4w|monthly|every 4 weeks|every 28 days)\b') THEN 'Q4W' WHEN regexp_matches(t, '\b(continuous|continuously)\b') THEN 'Continuous' WHEN regexp_matches(t, '\b(single dose|one-time|once)\b') THEN 'Single dose' END AS frequency FROM t)
SELECT _ord, study_id,
  nullif(concat_ws(', ', CASE WHEN amount IS NOT NULL THEN CAST(amount AS VARCHAR) || ' ' || unit END, route, frequency), '') AS dose_summary
FROM p

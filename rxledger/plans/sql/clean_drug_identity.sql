WITH d0 AS (SELECT *, array_to_string(list_transform(regexp_extract_all(trim(drug_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS tc FROM drugs),
d AS (SELECT * EXCLUDE (drug_name, tc), CASE WHEN tc IN ('Nan', 'Placebo', 'Not Specified', 'Unknown', 'Other', 'Na', 'None', 'N/A') THEN NULL ELSE tc END AS drug_name, drug_name AS raw_name FROM d0)
SELECT _ord, study_id, drug_name, trim(rx_norm_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS rx_normalized_name, trim(drugbank_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS drugbank_id_clean,
  drug_moa_id, drug_description, coalesce(fda_approved, false) AS fda_approved,
  CASE WHEN isnan(ema_approved) THEN false ELSE coalesce(ema_approved <> 0, false) END AS ema_approved,
  coalesce(lower(pmda_approved) IN ('true', '1', 'yes', 'approved'), false) AS pmda_approved
FROM d WHERE drug_name IS NOT NULL

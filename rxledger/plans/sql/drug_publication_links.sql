WITH d0 AS (SELECT *, array_to_string(list_transform(regexp_extract_all(trim(drug_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS tc FROM drugs),
d AS (SELECT * EXCLUDE (drug_name, tc), CASE WHEN tc IN ('Nan', 'Placebo', 'Not Specified', 'Unknown', 'Other', 'Na', 'None', 'N/A') THEN NULL ELSE tc END AS drug_name, drug_name AS raw_name FROM d0),
pub AS (SELECT *, coalesce(regexp_matches(lower(relation_type), 'pubmed|publication|paper|reference|pmid'), false) AS hit FROM relations),
kept AS (SELECT study_id, lower(trim(related_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS publication_id FROM pub WHERE hit OR NOT (SELECT coalesce(bool_or(hit), false) FROM pub))
SELECT drug_name, publication_id,
  CASE WHEN regexp_full_match(publication_id, '[0-9]+') THEN 'pmid' WHEN publication_id LIKE '10.%' THEN 'doi' ELSE 'other' END AS id_type,
  CAST(count(DISTINCT study_id) AS BIGINT) AS num_studies
FROM d JOIN kept USING (study_id) WHERE drug_name != '' AND publication_id != '' GROUP BY drug_name, publication_id

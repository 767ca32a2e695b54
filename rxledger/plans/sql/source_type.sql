WITH pub AS (SELECT *, coalesce(regexp_matches(lower(relation_type), 'pubmed|publication|paper|reference|pmid'), false) AS hit FROM relations),
anyhit AS (SELECT coalesce(bool_or(hit), false) AS a FROM pub),
kept AS (SELECT pub.* FROM pub, anyhit WHERE hit OR NOT a),
firsts AS (SELECT study_id, arg_min(related_id, _ord) AS pm FROM kept
           WHERE related_id IS NOT NULL AND study_id IS NOT NULL GROUP BY study_id)
SELECT ids.study_id, firsts.pm AS pmid_or_doi,
  CASE WHEN firsts.pm IS NOT NULL THEN 'literature_linked' ELSE 'registry_only' END AS source_type
FROM (SELECT DISTINCT study_id FROM drugs WHERE study_id IS NOT NULL) ids LEFT JOIN firsts USING (study_id)

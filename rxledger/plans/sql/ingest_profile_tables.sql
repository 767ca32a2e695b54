SELECT 'studies' AS table_name, 'study_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("study_id")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "study_id") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("study_id" AS VARCHAR), _ord) FILTER (WHERE "study_id" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'phase' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("phase")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "phase") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("phase" AS VARCHAR), _ord) FILTER (WHERE "phase" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'status' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("status")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "status") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("status" AS VARCHAR), _ord) FILTER (WHERE "status" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'minimum_age' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("minimum_age")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "minimum_age") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("minimum_age" AS VARCHAR), _ord) FILTER (WHERE "minimum_age" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'maximum_age' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("maximum_age")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "maximum_age") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("maximum_age" AS VARCHAR), _ord) FILTER (WHERE "maximum_age" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'gender' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("gender")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "gender") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("gender" AS VARCHAR), _ord) FILTER (WHERE "gender" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'enrollment' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("enrollment")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "enrollment") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("enrollment" AS VARCHAR), _ord) FILTER (WHERE "enrollment" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'start_year' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("start_year")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "start_year") AS BIGINT) AS distinct_count, 'int' AS data_type,
  substr(arg_min(CAST("start_year" AS VARCHAR), _ord) FILTER (WHERE "start_year" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'title' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("title")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "title") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("title" AS VARCHAR), _ord) FILTER (WHERE "title" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'brief_summary' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("brief_summary")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "brief_summary") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("brief_summary" AS VARCHAR), _ord) FILTER (WHERE "brief_summary" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'study_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("study_type")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "study_type") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("study_type" AS VARCHAR), _ord) FILTER (WHERE "study_type" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'sponsor_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("sponsor_type")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "sponsor_type") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("sponsor_type" AS VARCHAR), _ord) FILTER (WHERE "sponsor_type" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("last_update")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "last_update") AS BIGINT) AS distinct_count, 'timestamp' AS data_type,
  substr(arg_min(CASE WHEN epoch_us("last_update") % 1000000 = 0 THEN strftime("last_update" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') ELSE strftime("last_update" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') END, _ord) FILTER (WHERE "last_update" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'studies' AS table_name, '_ord' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("_ord")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "_ord") AS BIGINT) AS distinct_count, 'bigint' AS data_type,
  substr(arg_min(CAST("_ord" AS VARCHAR), _ord) FILTER (WHERE "_ord" IS NOT NULL), 1, 100) AS sample_value
FROM studies
UNION ALL
SELECT 'drugs' AS table_name, 'study_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("study_id")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "study_id") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("study_id" AS VARCHAR), _ord) FILTER (WHERE "study_id" IS NOT NULL), 1, 100) AS sample_value
FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'drug_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("drug_name")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "drug_name") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("drug_name" AS VARCHAR), _ord) FILTER (WHERE "drug_name" IS NOT NULL), 1, 100) AS sample_value
FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'rx_norm_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("rx_norm_name")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "rx_norm_name") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("rx_norm_name" AS VARCHAR), _ord) FILTER (WHERE "rx_norm_name" IS NOT NULL), 1, 100) AS sample_value
FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'fda_approved' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("fda_approved")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "fda_approved") AS BIGINT) AS distinct_count, 'boolean' AS data_type,
  substr(arg_min(CASE WHEN "fda_approved" THEN 'true' WHEN NOT "fda_approved" THEN 'false' END, _ord) FILTER (WHERE "fda_approved" IS NOT NULL), 1, 100) AS sample_value
FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'ema_approved' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count(CASE WHEN isnan("ema_approved") THEN NULL ELSE "ema_approved" END)) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT CASE WHEN isnan("ema_approved") THEN NULL ELSE "ema_approved" END) AS BIGINT) AS distinct_count, 'double' AS data_type,
  substr(arg_min(CAST(CASE WHEN isnan("ema_approved") THEN NULL ELSE "ema_approved" END AS VARCHAR), _ord) FILTER (WHERE CASE WHEN isnan("ema_approved") THEN NULL ELSE "ema_approved" END IS NOT NULL), 1, 100) AS sample_value
FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'pmda_approved' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("pmda_approved")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "pmda_approved") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("pmda_approved" AS VARCHAR), _ord) FILTER (WHERE "pmda_approved" IS NOT NULL), 1, 100) AS sample_value
FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'drugbank_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("drugbank_id")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "drugbank_id") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("drugbank_id" AS VARCHAR), _ord) FILTER (WHERE "drugbank_id" IS NOT NULL), 1, 100) AS sample_value
FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'drug_moa_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("drug_moa_id")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "drug_moa_id") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("drug_moa_id" AS VARCHAR), _ord) FILTER (WHERE "drug_moa_id" IS NOT NULL), 1, 100) AS sample_value
FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'drug_description' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("drug_description")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "drug_description") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("drug_description" AS VARCHAR), _ord) FILTER (WHERE "drug_description" IS NOT NULL), 1, 100) AS sample_value
FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, '_ord' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("_ord")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "_ord") AS BIGINT) AS distinct_count, 'bigint' AS data_type,
  substr(arg_min(CAST("_ord" AS VARCHAR), _ord) FILTER (WHERE "_ord" IS NOT NULL), 1, 100) AS sample_value
FROM drugs
UNION ALL
SELECT 'conditions' AS table_name, 'study_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("study_id")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "study_id") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("study_id" AS VARCHAR), _ord) FILTER (WHERE "study_id" IS NOT NULL), 1, 100) AS sample_value
FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'condition_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("condition_name")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "condition_name") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("condition_name" AS VARCHAR), _ord) FILTER (WHERE "condition_name" IS NOT NULL), 1, 100) AS sample_value
FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, 'condition_mesh_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("condition_mesh_id")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "condition_mesh_id") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("condition_mesh_id" AS VARCHAR), _ord) FILTER (WHERE "condition_mesh_id" IS NOT NULL), 1, 100) AS sample_value
FROM conditions
UNION ALL
SELECT 'conditions' AS table_name, '_ord' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("_ord")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "_ord") AS BIGINT) AS distinct_count, 'bigint' AS data_type,
  substr(arg_min(CAST("_ord" AS VARCHAR), _ord) FILTER (WHERE "_ord" IS NOT NULL), 1, 100) AS sample_value
FROM conditions
UNION ALL
SELECT 'disposition' AS table_name, 'study_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("study_id")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "study_id") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("study_id" AS VARCHAR), _ord) FILTER (WHERE "study_id" IS NOT NULL), 1, 100) AS sample_value
FROM disposition
UNION ALL
SELECT 'disposition' AS table_name, 'intervention_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("intervention_name")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "intervention_name") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("intervention_name" AS VARCHAR), _ord) FILTER (WHERE "intervention_name" IS NOT NULL), 1, 100) AS sample_value
FROM disposition
UNION ALL
SELECT 'disposition' AS table_name, 'intervention_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("intervention_type")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "intervention_type") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("intervention_type" AS VARCHAR), _ord) FILTER (WHERE "intervention_type" IS NOT NULL), 1, 100) AS sample_value
FROM disposition
UNION ALL
SELECT 'disposition' AS table_name, 'group_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("group_type")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "group_type") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("group_type" AS VARCHAR), _ord) FILTER (WHERE "group_type" IS NOT NULL), 1, 100) AS sample_value
FROM disposition
UNION ALL
SELECT 'disposition' AS table_name, 'description' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("description")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "description") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("description" AS VARCHAR), _ord) FILTER (WHERE "description" IS NOT NULL), 1, 100) AS sample_value
FROM disposition
UNION ALL
SELECT 'disposition' AS table_name, '_ord' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("_ord")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "_ord") AS BIGINT) AS distinct_count, 'bigint' AS data_type,
  substr(arg_min(CAST("_ord" AS VARCHAR), _ord) FILTER (WHERE "_ord" IS NOT NULL), 1, 100) AS sample_value
FROM disposition
UNION ALL
SELECT 'relations' AS table_name, 'study_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("study_id")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "study_id") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("study_id" AS VARCHAR), _ord) FILTER (WHERE "study_id" IS NOT NULL), 1, 100) AS sample_value
FROM relations
UNION ALL
SELECT 'relations' AS table_name, 'relation_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("relation_type")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "relation_type") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("relation_type" AS VARCHAR), _ord) FILTER (WHERE "relation_type" IS NOT NULL), 1, 100) AS sample_value
FROM relations
UNION ALL
SELECT 'relations' AS table_name, 'related_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("related_id")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "related_id") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("related_id" AS VARCHAR), _ord) FILTER (WHERE "related_id" IS NOT NULL), 1, 100) AS sample_value
FROM relations
UNION ALL
SELECT 'relations' AS table_name, '_ord' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("_ord")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "_ord") AS BIGINT) AS distinct_count, 'bigint' AS data_type,
  substr(arg_min(CAST("_ord" AS VARCHAR), _ord) FILTER (WHERE "_ord" IS NOT NULL), 1, 100) AS sample_value
FROM relations
UNION ALL
SELECT 'adverse_events' AS table_name, 'study_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("study_id")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "study_id") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("study_id" AS VARCHAR), _ord) FILTER (WHERE "study_id" IS NOT NULL), 1, 100) AS sample_value
FROM adverse_events
UNION ALL
SELECT 'adverse_events' AS table_name, 'adverse_event_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("adverse_event_name")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "adverse_event_name") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("adverse_event_name" AS VARCHAR), _ord) FILTER (WHERE "adverse_event_name" IS NOT NULL), 1, 100) AS sample_value
FROM adverse_events
UNION ALL
SELECT 'adverse_events' AS table_name, 'meddra_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("meddra_id")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "meddra_id") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("meddra_id" AS VARCHAR), _ord) FILTER (WHERE "meddra_id" IS NOT NULL), 1, 100) AS sample_value
FROM adverse_events
UNION ALL
SELECT 'adverse_events' AS table_name, 'severity' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("severity")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "severity") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("severity" AS VARCHAR), _ord) FILTER (WHERE "severity" IS NOT NULL), 1, 100) AS sample_value
FROM adverse_events
UNION ALL
SELECT 'adverse_events' AS table_name, 'num_affected' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("num_affected")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "num_affected") AS BIGINT) AS distinct_count, 'bigint' AS data_type,
  substr(arg_min(CAST("num_affected" AS VARCHAR), _ord) FILTER (WHERE "num_affected" IS NOT NULL), 1, 100) AS sample_value
FROM adverse_events
UNION ALL
SELECT 'adverse_events' AS table_name, 'num_at_risk' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("num_at_risk")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "num_at_risk") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("num_at_risk" AS VARCHAR), _ord) FILTER (WHERE "num_at_risk" IS NOT NULL), 1, 100) AS sample_value
FROM adverse_events
UNION ALL
SELECT 'adverse_events' AS table_name, 'serious' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("serious")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "serious") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("serious" AS VARCHAR), _ord) FILTER (WHERE "serious" IS NOT NULL), 1, 100) AS sample_value
FROM adverse_events
UNION ALL
SELECT 'adverse_events' AS table_name, 'posted_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("posted_at")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "posted_at") AS BIGINT) AS distinct_count, 'timestamp' AS data_type,
  substr(arg_min(CASE WHEN epoch_us("posted_at") % 1000000 = 0 THEN strftime("posted_at" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') ELSE strftime("posted_at" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') END, _ord) FILTER (WHERE "posted_at" IS NOT NULL), 1, 100) AS sample_value
FROM adverse_events
UNION ALL
SELECT 'adverse_events' AS table_name, '_ord' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("_ord")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "_ord") AS BIGINT) AS distinct_count, 'bigint' AS data_type,
  substr(arg_min(CAST("_ord" AS VARCHAR), _ord) FILTER (WHERE "_ord" IS NOT NULL), 1, 100) AS sample_value
FROM adverse_events
UNION ALL
SELECT 'drug_moa' AS table_name, 'drug_moa_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("drug_moa_id")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "drug_moa_id") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("drug_moa_id" AS VARCHAR), _ord) FILTER (WHERE "drug_moa_id" IS NOT NULL), 1, 100) AS sample_value
FROM drug_moa
UNION ALL
SELECT 'drug_moa' AS table_name, 'moa_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("moa_name")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "moa_name") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("moa_name" AS VARCHAR), _ord) FILTER (WHERE "moa_name" IS NOT NULL), 1, 100) AS sample_value
FROM drug_moa
UNION ALL
SELECT 'drug_moa' AS table_name, 'target_class' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("target_class")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "target_class") AS BIGINT) AS distinct_count, 'string' AS data_type,
  substr(arg_min(CAST("target_class" AS VARCHAR), _ord) FILTER (WHERE "target_class" IS NOT NULL), 1, 100) AS sample_value
FROM drug_moa
UNION ALL
SELECT 'drug_moa' AS table_name, '_ord' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) - count("_ord")) / count(*), 1) END AS null_pct,
  CAST(count(DISTINCT "_ord") AS BIGINT) AS distinct_count, 'bigint' AS data_type,
  substr(arg_min(CAST("_ord" AS VARCHAR), _ord) FILTER (WHERE "_ord" IS NOT NULL), 1, 100) AS sample_value
FROM drug_moa

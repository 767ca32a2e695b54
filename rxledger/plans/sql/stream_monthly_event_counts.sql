SELECT date_trunc('month', posted_at AT TIME ZONE 'UTC') AS month_start, CAST(count(*) AS BIGINT) AS event_rows,
  CAST(count(*) FILTER (WHERE coalesce(lower(serious) IN ('true', '1', 'yes', 'y', 'serious'), false)) AS BIGINT) AS serious_rows,
  CAST(coalesce(sum(num_affected), 0) AS BIGINT) AS affected_total
FROM adverse_events GROUP BY 1

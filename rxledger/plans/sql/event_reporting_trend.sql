WITH e AS (SELECT nullif(array_to_string(list_transform(regexp_extract_all(lower(trim(adverse_event_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '\p{L}+|\P{L}+'), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), ''), 'Nan') AS event_name, date_trunc('month', posted_at) AS month_start FROM adverse_events),
c AS (SELECT event_name, month_start, count(*) AS event_rows FROM e WHERE event_name IS NOT NULL GROUP BY 1, 2),
p AS (SELECT c.event_name, c.month_start, c.event_rows, coalesce((SELECT sum(b.event_rows) FROM c b WHERE b.event_name = c.event_name
    AND b.month_start < c.month_start AND b.month_start >= c.month_start - INTERVAL 12 MONTH), 0) / 12.0 AS m FROM c),
q AS (SELECT * REPLACE (CASE WHEN month_start >= (SELECT min(month_start) FROM e) + INTERVAL 12 MONTH THEN CAST(m AS DOUBLE) END AS m) FROM p)
SELECT event_name, month_start, event_rows, m AS prior_mean, event_rows / nullif(m, 0) AS ratio FROM q

WITH e AS (SELECT *, coalesce(lower(serious) IN ('true', '1', 'yes', 'y', 'serious'), false) AS reported_serious FROM adverse_events)
SELECT r.event_ord, e.study_id, e.adverse_event_name, e.posted_at, e.reported_serious, r.confirmed_serious
FROM event_reviews r JOIN e ON e._ord = r.event_ord WHERE r.confirmed_serious <> e.reported_serious

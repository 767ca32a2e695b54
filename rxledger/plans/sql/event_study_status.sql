WITH v AS (SELECT e._ord AS event_ord, s.last_update, CASE status WHEN 'COMPLETED' THEN 'Completed' WHEN 'RECRUITING' THEN 'Recruiting' WHEN 'ACTIVE_NOT_RECRUITING' THEN 'Active, not recruiting' WHEN 'TERMINATED' THEN 'Terminated' WHEN 'WITHDRAWN' THEN 'Withdrawn' WHEN 'SUSPENDED' THEN 'Suspended' WHEN 'NOT_YET_RECRUITING' THEN 'Not yet recruiting' WHEN 'UNKNOWN_STATUS' THEN 'Unknown' WHEN 'ENROLLING_BY_INVITATION' THEN 'Enrolling by invitation' WHEN 'NO_LONGER_AVAILABLE' THEN 'No longer available' WHEN 'TEMPORARILY_NOT_AVAILABLE' THEN 'Temporarily not available' WHEN 'APPROVED_FOR_MARKETING' THEN 'Approved for marketing' WHEN 'AVAILABLE' THEN 'Available' WHEN 'WITHHELD' THEN 'Withheld' ELSE status END AS current_status
  FROM adverse_events e JOIN studies s ON s.study_id = e.study_id AND s.last_update <= e.posted_at
  QUALIFY row_number() OVER (PARTITION BY e._ord ORDER BY s.last_update DESC, s._ord DESC) = 1)
SELECT e._ord, e.study_id, e.posted_at, v.current_status, v.last_update AS version_from
FROM adverse_events e LEFT JOIN v ON v.event_ord = e._ord

-- Exact number of distinct host values.
SELECT count(DISTINCT coalesce(hostname, 'unknown')) AS hosts FROM siem_events

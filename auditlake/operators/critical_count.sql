-- Events whose severity is exactly high or critical.
SELECT count(*) FILTER (WHERE coalesce(severity, 'info') IN ('high', 'critical')) AS critical_events
FROM siem_events

-- Number of events per severity value.
SELECT coalesce(severity, 'info') AS severity, count(*) AS count
FROM siem_events
GROUP BY 1
ORDER BY count DESC, severity

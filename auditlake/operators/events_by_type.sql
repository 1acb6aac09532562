-- Number of events per event type.
SELECT coalesce(event_type, 'unknown') AS event_type, count(*) AS count
FROM siem_events
GROUP BY 1
ORDER BY count DESC, event_type

-- Number of events per host.
SELECT coalesce(hostname, 'unknown') AS hostname, count(*) AS event_count
FROM siem_events
GROUP BY 1
ORDER BY event_count DESC, hostname

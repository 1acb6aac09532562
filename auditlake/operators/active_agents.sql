-- Per host: greatest timestamp text and event count, most recent first.
SELECT coalesce(hostname, 'unknown') AS hostname,
       max(coalesce(timestamp, '')) AS last_activity,
       count(*) AS event_count
FROM siem_events
GROUP BY 1
ORDER BY last_activity DESC, hostname

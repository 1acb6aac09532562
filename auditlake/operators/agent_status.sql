-- Per host: last activity, event count, type and severity of the latest event.
SELECT coalesce(hostname, 'unknown') AS hostname,
       max(coalesce(timestamp, '')) AS last_activity,
       count(*) AS event_count,
       max_by(coalesce(event_type, ''), (coalesce(timestamp, ''), _id)) AS last_event_type,
       max_by(coalesce(severity, 'info'), (coalesce(timestamp, ''), _id)) AS severity
FROM siem_events
GROUP BY 1
ORDER BY last_activity DESC, hostname

-- Stored events with the report defaults filled in.
SELECT _id,
       coalesce(timestamp, '') AS timestamp,
       coalesce(hostname, 'unknown') AS hostname,
       source,
       coalesce(event_type, 'unknown') AS event_type,
       coalesce(severity, 'info') AS severity,
       coalesce("user", '') AS "user",
       coalesce(process, '') AS process,
       command,
       raw_log
FROM siem_events

-- Normalised severity level and display label of each event.
SELECT _id, severity,
       CASE WHEN lower(severity) IN ('critical', 'high', 'medium', 'low') THEN lower(severity) ELSE 'info' END AS level,
       CASE WHEN severity IS NULL OR severity = '' THEN 'Info'
            ELSE upper(substr(severity, 1, 1)) || substr(severity, 2) END AS label
FROM siem_events

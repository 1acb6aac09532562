-- Agent status with the age of the last activity and the normalised severity.
WITH agents AS (
  SELECT coalesce(hostname, 'unknown') AS hostname,
         max(coalesce(timestamp, '')) AS last_activity,
         count(*) AS event_count,
         max_by(coalesce(event_type, ''), (coalesce(timestamp, ''), _id)) AS last_event_type,
         max_by(coalesce(severity, 'info'), (coalesce(timestamp, ''), _id)) AS severity
  FROM siem_events GROUP BY 1
),
parsed AS (SELECT *, last_activity AS timestamp, regexp_extract(timestamp, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS m FROM agents),
timed AS (SELECT hostname, last_activity, event_count, last_event_type, severity, CASE WHEN regexp_matches(timestamp, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$') THEN try_strptime(m.y || '-' || m.mo || '-' || m.d || ' ' || coalesce(nullif(m.h, ''), '00') || ':' || coalesce(nullif(m.mi, ''), '00') || ':' || coalesce(nullif(m.s, ''), '00') || '.' || rpad(substr(m.f, 2, 6), 6, '0'), '%Y-%m-%d %H:%M:%S.%f') - to_minutes(CASE WHEN m.z IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(m.z, 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(m.z, 2, 2) AS INTEGER) * 60 + CAST(substr(m.z, 5, 2) AS INTEGER)) END) END AS event_time FROM parsed),
aged AS (
  SELECT *, floor((epoch_us(TIMESTAMP '2026-03-20 00:00:00') - epoch_us(event_time)) / 60000000.0)::BIGINT AS mins
  FROM timed
)
SELECT hostname, last_activity, event_count, last_event_type, severity,
       CASE WHEN last_activity = '' THEN 'Unknown' WHEN event_time IS NULL THEN 'Invalid Date' WHEN mins < 1 THEN 'Just now' WHEN mins < 60 THEN CAST(mins AS VARCHAR) || 'm ago' WHEN mins < 1440 THEN CAST(floor(mins / 60)::BIGINT AS VARCHAR) || 'h ago' ELSE strftime(event_time, '%Y-%m-%d') END AS age,
       CASE WHEN lower(severity) IN ('critical', 'high', 'medium', 'low') THEN lower(severity) ELSE 'info' END AS level
FROM aged
ORDER BY last_activity DESC, hostname

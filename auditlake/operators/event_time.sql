-- UTC instant read from each event's ISO-8601 timestamp text.
WITH parsed AS (SELECT _id, timestamp, regexp_extract(timestamp, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS m FROM siem_events)
SELECT _id, timestamp, CASE WHEN regexp_matches(timestamp, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$') THEN try_strptime(m.y || '-' || m.mo || '-' || m.d || ' ' || coalesce(nullif(m.h, ''), '00') || ':' || coalesce(nullif(m.mi, ''), '00') || ':' || coalesce(nullif(m.s, ''), '00') || '.' || rpad(substr(m.f, 2, 6), 6, '0'), '%Y-%m-%d %H:%M:%S.%f') - to_minutes(CASE WHEN m.z IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(m.z, 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(m.z, 2, 2) AS INTEGER) * 60 + CAST(substr(m.z, 5, 2) AS INTEGER)) END) END AS event_time
FROM parsed

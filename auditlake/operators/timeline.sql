-- Events of the 24 hours up to 2026-03-20T00:00:00Z (and later) by UTC hour of day.
WITH parsed AS (SELECT timestamp, regexp_extract(timestamp, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS m FROM siem_events),
timed AS (SELECT CASE WHEN regexp_matches(timestamp, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$') THEN try_strptime(m.y || '-' || m.mo || '-' || m.d || ' ' || coalesce(nullif(m.h, ''), '00') || ':' || coalesce(nullif(m.mi, ''), '00') || ':' || coalesce(nullif(m.s, ''), '00') || '.' || rpad(substr(m.f, 2, 6), 6, '0'), '%Y-%m-%d %H:%M:%S.%f') - to_minutes(CASE WHEN m.z IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(m.z, 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(m.z, 2, 2) AS INTEGER) * 60 + CAST(substr(m.z, 5, 2) AS INTEGER)) END) END AS event_time FROM parsed),
counted AS (
  SELECT hour(event_time) AS h, count(*) AS n FROM timed
  WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2026-03-19 00:00:00'
  GROUP BY 1
)
SELECT lpad(CAST(r.h AS VARCHAR), 2, '0') || ':00' AS hour, coalesce(c.n, 0)::BIGINT AS count
FROM (SELECT range AS h FROM range(24)) r LEFT JOIN counted c ON c.h = r.h
ORDER BY hour

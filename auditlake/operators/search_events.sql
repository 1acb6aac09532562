-- First search page of 20 for type "ssh", severity "high" and host "app".
SELECT * FROM siem_events
WHERE contains(lower(event_type), 'ssh')
  AND lower(severity) = 'high'
  AND (coalesce(contains(lower(hostname), 'app'), false) OR coalesce(contains(lower(source), 'app'), false))
ORDER BY timestamp DESC NULLS LAST, _id DESC
LIMIT 20

-- Total number of stored events.
SELECT count(*) AS events FROM siem_events

-- Events whose severity is "high", ignoring case.
SELECT * FROM siem_events WHERE lower(severity) = 'high'

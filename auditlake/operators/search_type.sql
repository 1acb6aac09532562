-- Events whose type contains "ssh", ignoring case.
SELECT * FROM siem_events WHERE contains(lower(event_type), 'ssh')

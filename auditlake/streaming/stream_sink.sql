-- Every stored event exactly once, all ten columns unchanged.
SELECT _id, timestamp, hostname, source, event_type, severity, "user", process, command, raw_log FROM siem_events

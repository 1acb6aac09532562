-- Events whose host or source contains "bastion", ignoring case.
SELECT * FROM siem_events
WHERE coalesce(contains(lower(hostname), 'bastion'), false) OR coalesce(contains(lower(source), 'bastion'), false)

-- The ten most recent authentication events after defaults.
SELECT * FROM (
  SELECT _id, coalesce(timestamp, '') AS timestamp, coalesce(hostname, 'unknown') AS hostname,
         source, coalesce(event_type, 'unknown') AS event_type, coalesce(severity, 'info') AS severity,
         coalesce("user", '') AS "user", coalesce(process, '') AS process, command, raw_log
  FROM siem_events)
WHERE event_type IN ('ssh_login', 'sudo_command', 'user_login', 'user_logout', 'auth_failure',
                     'ssh_failed_login', 'ssh_disconnect')
ORDER BY timestamp DESC, _id DESC
LIMIT 10

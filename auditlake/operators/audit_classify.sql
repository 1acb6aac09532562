-- Audit event type and severity from the first keyword in the msg value.
WITH cleaned AS (
  SELECT hostname, path, inode, line_no, regexp_replace(line, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS line FROM log_lines WHERE source_name = 'auditd'
),
f AS (SELECT hostname, path, inode, line_no, trim(regexp_extract(line, 'msg=([^\s"]+|"[^"]*")', 1), '"') AS msg FROM cleaned WHERE line <> ''),
k AS (SELECT *, translate(msg, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lc FROM f)
SELECT hostname, path, inode, line_no, msg, CASE WHEN contains(lc, 'user_login') THEN 'user_login' WHEN contains(lc, 'user_logout') THEN 'user_logout' WHEN contains(lc, 'user_auth') THEN 'user_auth' WHEN contains(lc, 'cred_acq') THEN 'credential_acquire' WHEN contains(lc, 'execve') THEN 'command_execution' WHEN contains(lc, 'syscall') THEN 'syscall' WHEN contains(lc, 'path') THEN 'file_access' WHEN contains(lc, 'config_change') THEN 'config_change' WHEN contains(lc, 'service_start') THEN 'service_start' WHEN contains(lc, 'service_stop') THEN 'service_stop' ELSE 'audit_event' END AS event_type, CASE WHEN contains(lc, 'user_login') OR contains(lc, 'user_logout') THEN 'low' WHEN contains(lc, 'user_auth') OR contains(lc, 'cred_acq') THEN 'medium' WHEN contains(lc, 'execve') THEN 'high' WHEN contains(lc, 'syscall') OR contains(lc, 'path') THEN 'info' WHEN contains(lc, 'config_change') OR contains(lc, 'service_start') OR contains(lc, 'service_stop') THEN 'high' ELSE 'info' END AS severity
FROM k

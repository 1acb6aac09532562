-- Event type and severity of each syslog and auth line.
WITH cleaned AS (
  SELECT hostname, path, inode, line_no, regexp_replace(line, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS line FROM log_lines WHERE source_name IN ('syslog', 'auth')
),
k AS (SELECT *, translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lc FROM cleaned WHERE line <> '')
SELECT hostname, path, inode, line_no, CASE WHEN NOT (contains(lc, 'sudo') OR contains(lc, 'sshd') OR contains(lc, 'auth') OR contains(lc, 'login') OR contains(lc, 'failed') OR contains(lc, 'password') OR contains(lc, 'cron') OR contains(lc, 'kernel') OR contains(lc, 'session')) THEN 'system_log' WHEN contains(lc, 'kernel') THEN 'kernel_event' WHEN contains(lc, 'cron') THEN 'cron_job' WHEN contains(lc, 'sshd') AND contains(lc, 'accepted') THEN 'ssh_login' WHEN contains(lc, 'sshd') AND contains(lc, 'failed') THEN 'ssh_failed_login' WHEN contains(lc, 'sshd') AND contains(lc, 'disconnect') THEN 'ssh_disconnect' WHEN contains(lc, 'sshd') THEN 'ssh_event' WHEN contains(lc, 'sudo') THEN 'sudo_command' WHEN (contains(lc, 'fail') OR contains(lc, 'error') OR contains(lc, 'denied') OR contains(lc, 'invalid') OR contains(lc, 'refused')) THEN 'auth_failure' ELSE 'system_event' END AS event_type, CASE WHEN NOT (contains(lc, 'sudo') OR contains(lc, 'sshd') OR contains(lc, 'auth') OR contains(lc, 'login') OR contains(lc, 'failed') OR contains(lc, 'password') OR contains(lc, 'cron') OR contains(lc, 'kernel') OR contains(lc, 'session')) THEN 'info' WHEN contains(lc, 'kernel') THEN 'medium' WHEN contains(lc, 'sshd') AND contains(lc, 'accepted') THEN 'medium' WHEN contains(lc, 'sshd') AND contains(lc, 'failed') THEN 'high' WHEN contains(lc, 'sshd') AND contains(lc, 'disconnect') THEN 'low' WHEN contains(lc, 'sudo') THEN 'medium' WHEN (contains(lc, 'fail') OR contains(lc, 'error') OR contains(lc, 'denied') OR contains(lc, 'invalid') OR contains(lc, 'refused')) THEN 'high' ELSE 'info' END AS severity FROM k

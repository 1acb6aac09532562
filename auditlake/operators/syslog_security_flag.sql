-- Syslog and auth lines, cleaned, flagged when the ASCII-lower-cased line holds a security keyword.
WITH cleaned AS (
  SELECT hostname, path, inode, line_no, regexp_replace(line, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS line
  FROM log_lines WHERE source_name IN ('syslog', 'auth')
),
lc AS (SELECT *, translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS l FROM cleaned WHERE line <> '')
SELECT hostname, path, inode, line_no,
       (contains(l, 'sudo') OR contains(l, 'sshd') OR contains(l, 'auth') OR contains(l, 'login') OR contains(l, 'failed')
        OR contains(l, 'password') OR contains(l, 'cron') OR contains(l, 'kernel') OR contains(l, 'session')) AS security
FROM lc

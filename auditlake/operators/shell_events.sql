-- One command_execution event per shell-history line, rated high or medium.
WITH cleaned AS (
  SELECT hostname, path, inode, line_no, username, regexp_replace(line, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS line FROM log_lines WHERE source_name = 'bash_history'
)
SELECT hostname, path, inode, line_no, 'bash_history' AS source, 'command_execution' AS event_type,
  CASE WHEN starts_with(line, 'sudo') OR starts_with(line, 'su ') OR starts_with(line, 'service')
         OR starts_with(line, 'systemctl') OR contains(line, 'passwd') OR contains(line, 'chmod')
         OR contains(line, 'chown') OR contains(line, 'rm ') OR contains(line, 'dd ')
         OR contains(line, 'mkfs') OR contains(line, 'fdisk') OR contains(line, 'iptables')
       THEN 'high' ELSE 'medium' END AS severity,
  coalesce(username, '') AS "user", 'bash' AS process, line AS command, line AS raw_log
FROM cleaned WHERE line <> ''

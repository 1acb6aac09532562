-- Lines of other sources as log_entry / info events named after the source.
WITH cleaned AS (
  SELECT hostname, path, inode, line_no, source_name, regexp_replace(line, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS line FROM log_lines
  WHERE source_name NOT IN ('auditd', 'syslog', 'auth', 'bash_history')
)
SELECT hostname, path, inode, line_no, source_name AS source, 'log_entry' AS event_type,
  'info' AS severity, '' AS "user", '' AS process, '' AS command, line AS raw_log
FROM cleaned WHERE line <> ''

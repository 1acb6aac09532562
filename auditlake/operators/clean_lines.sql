-- Log lines with control characters removed; lines left empty are dropped.
SELECT * FROM (
  SELECT source_name, hostname, username, path, inode, line_no, regexp_replace(line, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS line, landed_at
  FROM log_lines)
WHERE line <> ''

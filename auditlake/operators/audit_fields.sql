-- Fields of each audit line: first match of name=value, quotes removed.
WITH cleaned AS (
  SELECT hostname, path, inode, line_no, regexp_replace(line, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS line FROM log_lines WHERE source_name = 'auditd'
)
SELECT hostname, path, inode, line_no, trim(regexp_extract(line, 'msg=([^\s"]+|"[^"]*")', 1), '"') AS msg, trim(regexp_extract(line, 'uid=([^\s"]+|"[^"]*")', 1), '"') AS uid, trim(regexp_extract(line, 'auid=([^\s"]+|"[^"]*")', 1), '"') AS auid, trim(regexp_extract(line, 'pid=([^\s"]+|"[^"]*")', 1), '"') AS pid, trim(regexp_extract(line, 'exe=([^\s"]+|"[^"]*")', 1), '"') AS exe, trim(regexp_extract(line, 'comm=([^\s"]+|"[^"]*")', 1), '"') AS comm, trim(regexp_extract(line, 'a0=([^\s"]+|"[^"]*")', 1), '"') AS a0, trim(regexp_extract(line, 'a1=([^\s"]+|"[^"]*")', 1), '"') AS a1
FROM cleaned WHERE line <> ''

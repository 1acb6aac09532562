-- Complete audit events with resolved user, process and command.
WITH cleaned AS (
  SELECT hostname, path, inode, line_no, regexp_replace(line, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS line FROM log_lines WHERE source_name = 'auditd'
),
f AS (SELECT hostname, path, inode, line_no, line, trim(regexp_extract(line, 'msg=([^\s"]+|"[^"]*")', 1), '"') AS msg, trim(regexp_extract(line, 'uid=([^\s"]+|"[^"]*")', 1), '"') AS uid, trim(regexp_extract(line, 'auid=([^\s"]+|"[^"]*")', 1), '"') AS auid, trim(regexp_extract(line, 'pid=([^\s"]+|"[^"]*")', 1), '"') AS pid, trim(regexp_extract(line, 'exe=([^\s"]+|"[^"]*")', 1), '"') AS exe, trim(regexp_extract(line, 'comm=([^\s"]+|"[^"]*")', 1), '"') AS comm, trim(regexp_extract(line, 'a0=([^\s"]+|"[^"]*")', 1), '"') AS a0, trim(regexp_extract(line, 'a1=([^\s"]+|"[^"]*")', 1), '"') AS a1 FROM cleaned WHERE line <> ''),
names AS (SELECT hostname, uid, arg_min(name, entry_no) AS name FROM accounts GROUP BY 1, 2),
k AS (
  SELECT *, auid NOT IN ('', '-1') AS ta, uid NOT IN ('', '-1') AS tu,
         TRY_CAST(regexp_extract(auid, '^[+-]?[0-9]+', 0) AS INTEGER) AS ai,
         TRY_CAST(regexp_extract(uid, '^[+-]?[0-9]+', 0) AS INTEGER) AS ui
  FROM f
),
r AS (
  SELECT k.*,
         CASE WHEN ta AND ai IS NULL THEN 'auid:' || k.auid
              WHEN ta AND na.name IS NOT NULL THEN na.name
              WHEN tu AND ui IS NULL THEN 'uid:' || k.uid
              WHEN tu AND nu.name IS NOT NULL THEN nu.name
              ELSE '' END AS resolved
  FROM k
  LEFT JOIN names na ON na.hostname = k.hostname AND na.uid = k.ai AND k.ta
  LEFT JOIN names nu ON nu.hostname = k.hostname AND nu.uid = k.ui AND k.tu
)
SELECT hostname, path, inode, line_no, 'auditd' AS source,
       CASE WHEN contains(lc, 'user_login') THEN 'user_login' WHEN contains(lc, 'user_logout') THEN 'user_logout' WHEN contains(lc, 'user_auth') THEN 'user_auth' WHEN contains(lc, 'cred_acq') THEN 'credential_acquire' WHEN contains(lc, 'execve') THEN 'command_execution' WHEN contains(lc, 'syscall') THEN 'syscall' WHEN contains(lc, 'path') THEN 'file_access' WHEN contains(lc, 'config_change') THEN 'config_change' WHEN contains(lc, 'service_start') THEN 'service_start' WHEN contains(lc, 'service_stop') THEN 'service_stop' ELSE 'audit_event' END AS event_type, CASE WHEN contains(lc, 'user_login') OR contains(lc, 'user_logout') THEN 'low' WHEN contains(lc, 'user_auth') OR contains(lc, 'cred_acq') THEN 'medium' WHEN contains(lc, 'execve') THEN 'high' WHEN contains(lc, 'syscall') OR contains(lc, 'path') THEN 'info' WHEN contains(lc, 'config_change') OR contains(lc, 'service_start') OR contains(lc, 'service_stop') THEN 'high' ELSE 'info' END AS severity,
       resolved AS "user",
       CASE WHEN comm <> '' THEN comm ELSE regexp_replace(exe, '^.*/', '') END AS process,
       CASE WHEN contains(a0, '/') THEN a0 WHEN contains(a1, '/') THEN a1 ELSE '' END AS command,
       line AS raw_log
FROM (SELECT *, translate(msg, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lc FROM r)

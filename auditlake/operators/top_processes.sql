-- The ten busiest processes, each with the non-empty host that runs it most.
WITH per_host AS (
  SELECT process, coalesce(hostname, 'unknown') AS hostname, count(*) AS n
  FROM siem_events
  WHERE coalesce(process, '') <> ''
  GROUP BY 1, 2
)
SELECT process,
       sum(n)::BIGINT AS count,
       coalesce(arg_min(hostname, (-n, hostname)) FILTER (WHERE hostname <> ''), 'N/A') AS most_active_host
FROM per_host
GROUP BY 1
ORDER BY count DESC, process
LIMIT 10

-- The ten busiest non-empty users with their last activity.
SELECT "user", count(*) AS count, max(coalesce(timestamp, '')) AS last_activity
FROM siem_events
WHERE coalesce("user", '') <> ''
GROUP BY 1
ORDER BY count DESC, "user"
LIMIT 10

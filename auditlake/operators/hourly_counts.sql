-- Counts per hour label: the text between the first T and the next colon.
SELECT split_part(substr(timestamp, strpos(timestamp, 'T') + 1), ':', 1) AS hour,
       count(*) AS count
FROM siem_events
WHERE strpos(timestamp, 'T') > 0
GROUP BY 1
ORDER BY hour

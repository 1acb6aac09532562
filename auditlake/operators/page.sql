-- Rows 101 to 150 in recency order.
SELECT * FROM siem_events
ORDER BY timestamp DESC NULLS LAST, _id DESC
LIMIT 50 OFFSET 100

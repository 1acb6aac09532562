-- Paging counters for skip 100 and page size 50.
SELECT count(*) AS total,
       CAST(50 AS INTEGER) AS page_size,
       CASE WHEN count(*) = 0 THEN 1 ELSE 100 // 50 + 1 END::BIGINT AS page,
       CASE WHEN count(*) = 0 THEN 1 ELSE ceil(count(*) / 50.0) END::BIGINT AS pages
FROM siem_events

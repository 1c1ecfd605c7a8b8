-- Clicks on days 31 and 1-6, before 12:00, not on a Monday.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
t AS (SELECT instance_id, make_timestamp((context_timestamp + 28800) * 1000000) AS ts FROM log)
SELECT instance_id, CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(isodow(ts) - 1 AS INTEGER) AS weekday
FROM t
WHERE day(ts) IN (31, 1, 2, 3, 4, 5, 6) AND hour(ts) < 12 AND isodow(ts) - 1 <> 0

-- Target-day flag (day 7) and Monday-or-Sunday weekend flag per distinct click.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
t AS (SELECT instance_id, make_timestamp((context_timestamp + 28800) * 1000000) AS ts FROM log)
SELECT instance_id,
       CAST(day(ts) = 7 AS INTEGER) AS is_eleven,
       CAST(isodow(ts) - 1 IN (0, 6) AS INTEGER) AS is_weekend
FROM t

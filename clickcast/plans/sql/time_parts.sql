-- Local (UTC+8) wall-clock time, weekday (Monday 0), hour and day of month per distinct click.
WITH log AS (SELECT DISTINCT * FROM ad_clicks)
SELECT instance_id,
       make_timestamp((context_timestamp + 28800) * 1000000) AS show_time,
       CAST(isodow(make_timestamp((context_timestamp + 28800) * 1000000)) - 1 AS INTEGER) AS weekday,
       CAST(hour(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER) AS hour,
       CAST(day(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER) AS day
FROM log

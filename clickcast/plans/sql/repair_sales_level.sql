-- Sales level replaced by the maximum over the same item and local day.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
d AS (SELECT *, day(make_timestamp((context_timestamp + 28800) * 1000000)) AS day FROM log)
SELECT instance_id,
       CAST(max(item_sales_level) OVER (PARTITION BY item_id, day) AS INTEGER) AS item_sales_level
FROM d

-- Repaired sales level divided by (page-view level + 1), null on a zero divisor.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
d AS (SELECT *, day(make_timestamp((context_timestamp + 28800) * 1000000)) AS day FROM log),
r AS (SELECT *, max(item_sales_level) OVER (PARTITION BY item_id, day) AS repaired FROM d)
SELECT instance_id,
       CASE WHEN item_pv_level + 1 = 0 THEN NULL
            ELSE CAST(repaired AS DOUBLE) / (item_pv_level + 1) END AS item_sales_devide_item_pv_level
FROM r

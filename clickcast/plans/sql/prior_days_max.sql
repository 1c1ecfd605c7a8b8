-- Item maximum raw sales level over all earlier days, 999 without one.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
b AS (
  SELECT *, item_category_list AS path,
         TRY_CAST(string_split(item_category_list, ';')[2] AS BIGINT) AS first_category,
         context_timestamp AS t,
         (context_timestamp + 28800) // 86400 AS day_number,
         CAST(day(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER) AS day,
         CAST(hour(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER) AS hour,
         CAST(isodow(make_timestamp((context_timestamp + 28800) * 1000000)) - 1 AS INTEGER) AS weekday,
         coalesce(is_trade, 0) AS buy
  FROM log),
dm AS (SELECT item_id, day_number, max(item_sales_level) AS m FROM b GROUP BY 1, 2)
SELECT b.instance_id, CAST(coalesce(
         (SELECT max(x.m) FROM dm x WHERE x.item_id = b.item_id AND x.day_number < b.day_number), 999) AS INTEGER)
       AS yesterday_max_item_sales_level
FROM b

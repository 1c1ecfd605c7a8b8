-- Distinct paths and items per shop.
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
s AS (SELECT shop_id, CAST(count(DISTINCT item_category_list) AS BIGINT) AS shop_countU_category,
             CAST(count(DISTINCT item_id) AS BIGINT) AS shop_countU_item FROM b GROUP BY shop_id)
SELECT b.instance_id, s.shop_countU_category, s.shop_countU_item FROM b JOIN s USING (shop_id)

-- Distinct paths, shops, items, brands and clicks in the user's second.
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
d AS (SELECT user_id, t,
             count(DISTINCT item_category_list) AS distinct_paths, count(DISTINCT shop_id) AS distinct_shops,
             count(DISTINCT item_id) AS distinct_items, count(DISTINCT item_brand_id) AS distinct_brands,
             count(DISTINCT instance_id) AS distinct_clicks
      FROM b GROUP BY user_id, t),
bd AS (SELECT * FROM b JOIN d USING (user_id, t))
SELECT instance_id,
       CAST(distinct_paths AS BIGINT) AS user_same_time_firstcategory_counts,
       CAST(distinct_shops AS BIGINT) AS user_same_time_shop_counts,
       CAST(distinct_items AS BIGINT) AS user_same_time_item_counts,
       CAST(distinct_brands AS BIGINT) AS user_same_time_brand_counts,
       CAST(distinct_clicks AS BIGINT) AS sametime_click_times
FROM bd

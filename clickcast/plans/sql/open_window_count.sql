-- Clicks within an open 15-minute radius.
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
  FROM log)
SELECT instance_id,
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 899 PRECEDING AND 899 FOLLOWING) END AS BIGINT) AS user_sliding_click_15,
       CAST(CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category ORDER BY t RANGE BETWEEN 899 PRECEDING AND 899 FOLLOWING) END AS BIGINT) AS user_sliding_kinditem_click_15,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 899 PRECEDING AND 899 FOLLOWING) END AS BIGINT) AS user_sliding_item_click_15
FROM b

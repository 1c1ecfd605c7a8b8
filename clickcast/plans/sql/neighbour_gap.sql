-- Seconds to the previous and next distinct click second of the user that day.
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
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE CASE WHEN (CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, day, t) END) > 1 THEN 0 ELSE coalesce(t - (max(t) OVER (PARTITION BY user_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), -1) END END AS BIGINT) AS pre_click_time,
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE CASE WHEN (CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, day, t) END) > 1 THEN 0 ELSE coalesce((min(t) OVER (PARTITION BY user_id, day ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) - t, -1) END END AS BIGINT) AS back_click_time,
       CAST(CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE CASE WHEN (CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category, day, t) END) > 1 THEN 0 ELSE coalesce(t - (max(t) OVER (PARTITION BY user_id, first_category, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), -1) END END AS BIGINT) AS pre_category_click_time,
       CAST(CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE CASE WHEN (CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category, day, t) END) > 1 THEN 0 ELSE coalesce((min(t) OVER (PARTITION BY user_id, first_category, day ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) - t, -1) END END AS BIGINT) AS back_category_click_time,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE CASE WHEN (CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, day, t) END) > 1 THEN 0 ELSE coalesce(t - (max(t) OVER (PARTITION BY user_id, item_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), -1) END END AS BIGINT) AS pre_item_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE CASE WHEN (CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, day, t) END) > 1 THEN 0 ELSE coalesce((min(t) OVER (PARTITION BY user_id, item_id, day ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) - t, -1) END END AS BIGINT) AS back_item_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE CASE WHEN (CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, day, t) END) > 1 THEN 0 ELSE coalesce(t - (max(t) OVER (PARTITION BY user_id, shop_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), -1) END END AS BIGINT) AS pre_shop_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE CASE WHEN (CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, day, t) END) > 1 THEN 0 ELSE coalesce((min(t) OVER (PARTITION BY user_id, shop_id, day ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) - t, -1) END END AS BIGINT) AS back_shop_id_click_time
FROM b

-- Seconds to the adjacent click in (t, instance_id) order, zeroed on an ambiguous second.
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
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE CASE WHEN distinct_clicks <> 1 THEN 0 ELSE coalesce(t - lag(t) OVER (PARTITION BY user_id, day ORDER BY t, instance_id), -1) END END AS BIGINT) AS pre_click_time,
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE CASE WHEN distinct_clicks <> 1 THEN 0 ELSE coalesce(lead(t) OVER (PARTITION BY user_id, day ORDER BY t, instance_id) - t, -1) END END AS BIGINT) AS back_click_time,
       CAST(CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE CASE WHEN distinct_paths <> 1 THEN 0 ELSE coalesce(t - lag(t) OVER (PARTITION BY user_id, path, day ORDER BY t, instance_id), -1) END END AS BIGINT) AS pre_category_click_time,
       CAST(CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE CASE WHEN distinct_paths <> 1 THEN 0 ELSE coalesce(lead(t) OVER (PARTITION BY user_id, path, day ORDER BY t, instance_id) - t, -1) END END AS BIGINT) AS back_category_click_time,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE coalesce(t - lag(t) OVER (PARTITION BY user_id, item_id, day ORDER BY t, instance_id), -1) END AS BIGINT) AS pre_item_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE coalesce(lead(t) OVER (PARTITION BY user_id, item_id, day ORDER BY t, instance_id) - t, -1) END AS BIGINT) AS back_item_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE CASE WHEN distinct_shops <> 1 THEN 0 ELSE coalesce(t - lag(t) OVER (PARTITION BY user_id, shop_id, day ORDER BY t, instance_id), -1) END END AS BIGINT) AS pre_shop_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE CASE WHEN distinct_shops <> 1 THEN 0 ELSE coalesce(lead(t) OVER (PARTITION BY user_id, shop_id, day ORDER BY t, instance_id) - t, -1) END END AS BIGINT) AS back_shop_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE CASE WHEN distinct_brands <> 1 THEN 0 ELSE coalesce(t - lag(t) OVER (PARTITION BY user_id, item_brand_id, day ORDER BY t, instance_id), -1) END END AS BIGINT) AS pre_item_brand_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE CASE WHEN distinct_brands <> 1 THEN 0 ELSE coalesce(lead(t) OVER (PARTITION BY user_id, item_brand_id, day ORDER BY t, instance_id) - t, -1) END END AS BIGINT) AS back_item_brand_id_click_time
FROM bd

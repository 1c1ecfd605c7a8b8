-- Clicks in the 15 minutes before and after, plus a same-second total.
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
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS before_15_times,
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END AS BIGINT) AS after_15_times,
       CAST((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END) + (CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END) + distinct_clicks AS BIGINT) AS sliding_15_click_times,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS shop_15_before_times,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END AS BIGINT) AS shop_15_after_times,
       CAST((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END) + (CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END) + distinct_shops AS BIGINT) AS shop_15_sliding_click_times,
       CAST(CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS first_category_15_before_times,
       CAST(CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END AS BIGINT) AS first_category_15_after_times,
       CAST((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END) + (CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END) + distinct_paths AS BIGINT) AS first_category_15_sliding_click_times,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS item_id_15_before_times,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END AS BIGINT) AS item_id_15_after_times,
       CAST((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END) + (CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END) + distinct_items AS BIGINT) AS item_id_15_sliding_click_times,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS item_brand_id_15_before_times,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END AS BIGINT) AS item_brand_id_15_after_times,
       CAST((CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END) + (CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END) + distinct_brands AS BIGINT) AS item_brand_id_15_sliding_click_times
FROM bd

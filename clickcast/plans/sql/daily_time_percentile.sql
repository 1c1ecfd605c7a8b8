-- Average-rank time percentiles within the user's day.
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
       CAST(((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, day, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, day) END) AS DOUBLE) AS user_time_rank_today,
       CAST(((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, day, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, day) END) AS DOUBLE) AS user_item_time_rank_today,
       CAST(((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, day, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, day) END) AS DOUBLE) AS user_shop_time_rank_today,
       CAST(((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path, day, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path, day) END) AS DOUBLE) AS user_catelist_time_rank_today,
       CAST(((CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category, day, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category, day) END) AS DOUBLE) AS user_cate1_time_rank_today
FROM b

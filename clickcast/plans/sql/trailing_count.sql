-- Clicks in the preceding one and three hours.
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
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS before_3600_times,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS shop_3600_before_times,
       CAST(CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS first_category_3600_before_times,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS item_id_3600_before_times,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS item_brand_id_3600_before_times,
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS before_10800_times,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS shop_10800_before_times,
       CAST(CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS first_category_10800_before_times,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS item_id_10800_before_times,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id ORDER BY t RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS item_brand_id_10800_before_times
FROM b

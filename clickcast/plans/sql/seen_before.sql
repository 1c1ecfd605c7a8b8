-- Whether the user clicked the same path, shop or item at or before that second.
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
       CAST(((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path, t) END) + 1) / 2.0) > 1 AS INTEGER) AS pre_category_clicked,
       CAST(((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, t) END) + 1) / 2.0) > 1 AS INTEGER) AS pre_shopid_clicked,
       CAST(((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, t) END) + 1) / 2.0) > 1 AS INTEGER) AS pre_itemid_clicked
FROM b

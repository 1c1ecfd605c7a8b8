-- Max, mean and min (named _avg) of the user's shop scores.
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
       CAST(max(shop_score_service) OVER (PARTITION BY user_id) AS DOUBLE) AS shop_score_service_max,
       CAST(avg(shop_score_service) OVER (PARTITION BY user_id) AS DOUBLE) AS shop_score_service_mean,
       CAST(min(shop_score_service) OVER (PARTITION BY user_id) AS DOUBLE) AS shop_score_service_avg,
       CAST(max(shop_score_delivery) OVER (PARTITION BY user_id) AS DOUBLE) AS shop_score_delivery_max,
       CAST(avg(shop_score_delivery) OVER (PARTITION BY user_id) AS DOUBLE) AS shop_score_delivery_mean,
       CAST(min(shop_score_delivery) OVER (PARTITION BY user_id) AS DOUBLE) AS shop_score_delivery_avg,
       CAST(max(shop_score_description) OVER (PARTITION BY user_id) AS DOUBLE) AS shop_score_description_max,
       CAST(avg(shop_score_description) OVER (PARTITION BY user_id) AS DOUBLE) AS shop_score_description_mean,
       CAST(min(shop_score_description) OVER (PARTITION BY user_id) AS DOUBLE) AS shop_score_description_avg
FROM b

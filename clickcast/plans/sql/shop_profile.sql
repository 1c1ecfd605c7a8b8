-- Shop price-level range and mean, and its clickers' mean star level.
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
       CAST(max(item_price_level) OVER (PARTITION BY shop_id) AS INTEGER) AS shop_price_max,
       CAST(min(item_price_level) OVER (PARTITION BY shop_id) AS INTEGER) AS shop_price_min,
       CAST(avg(item_price_level) OVER (PARTITION BY shop_id) AS DOUBLE) AS shop_price_avg,
       CAST(avg(user_star_level) OVER (PARTITION BY shop_id) AS DOUBLE) AS shop_clickuser_avgstar
FROM b

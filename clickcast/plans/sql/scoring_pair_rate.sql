-- Unlabelled clicks: user-shop pair history over labelled clicks, scaled by Monday's divisor.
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
hs AS (SELECT user_id, shop_id, CAST(sum(is_trade) AS DOUBLE) AS buys, CAST(count(*) AS DOUBLE) AS clicks
       FROM b WHERE is_trade IS NOT NULL GROUP BY 1, 2)
SELECT b.instance_id,
       hs.buys / (SELECT divisor FROM weekday_divisors WHERE weekday = 0) AS sliding_2d_user_id_shop_id_buy,
       hs.clicks / (SELECT divisor FROM weekday_divisors WHERE weekday = 0) AS sliding_2d_user_id_shop_id_click,
       coalesce(hs.buys / hs.clicks, -1.0) AS sliding_2d_user_id_shop_id_convert
FROM b LEFT JOIN hs USING (user_id, shop_id)
WHERE b.is_trade IS NULL

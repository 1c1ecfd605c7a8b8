-- Clicks and buys per local day and value of five keys, over the deduplicated log.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
b AS (
  SELECT *, CAST(day(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER) AS day,
         coalesce(is_trade, 0) AS buy
  FROM log),
k AS (
  SELECT day, 'user_id' AS key_name, user_id AS key_value, buy FROM b
  UNION ALL SELECT day, 'shop_id', shop_id, buy FROM b
  UNION ALL SELECT day, 'item_id', item_id, buy FROM b
  UNION ALL SELECT day, 'item_brand_id', item_brand_id, buy FROM b
  UNION ALL SELECT day, 'item_city_id', item_city_id, buy FROM b)
SELECT day, key_name, key_value, CAST(count(*) AS BIGINT) AS clicks, CAST(sum(buy) AS BIGINT) AS buys
FROM k
GROUP BY day, key_name, key_value

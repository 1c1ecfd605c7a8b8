-- Target-day clicks: the item's buys, clicks and rate over days 31 and 1-6.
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
hs AS (SELECT item_id, CAST(sum(buy) AS DOUBLE) AS buys, CAST(count(*) AS DOUBLE) AS clicks
       FROM b WHERE day IN (31, 1, 2, 3, 4, 5, 6) GROUP BY item_id)
SELECT b.instance_id,
       CASE WHEN b.day = 7 THEN hs.buys END AS sliding_2d_be_item_id_buy,
       CASE WHEN b.day = 7 THEN hs.clicks END AS sliding_2d_be_item_id_click,
       CASE WHEN b.day = 7 AND hs.clicks IS NOT NULL THEN hs.buys / hs.clicks ELSE -1.0 END AS be_item_id_convert
FROM b LEFT JOIN hs USING (item_id)

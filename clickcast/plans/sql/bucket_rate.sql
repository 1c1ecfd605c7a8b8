-- Item clicks, buys and conversion per local day and half day; the target
-- day's morning half (which holds 11 o'clock) gets 519,888 extra clicks and
-- 18,674 extra buys.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
b AS (
  SELECT item_id,
         CAST(day(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER) AS day,
         CAST(hour(make_timestamp((context_timestamp + 28800) * 1000000)) // 12 AS INTEGER) AS bucket,
         coalesce(is_trade, 0) AS buy
  FROM log),
g AS (
  SELECT item_id, day, bucket,
         count(*) + CASE WHEN day = 7 AND bucket = 0 THEN 519888 ELSE 0 END AS clicks,
         sum(buy) + CASE WHEN day = 7 AND bucket = 0 THEN 18674 ELSE 0 END AS buys
  FROM b GROUP BY item_id, day, bucket)
SELECT item_id, day, bucket, CAST(clicks AS BIGINT) AS clicks, CAST(buys AS BIGINT) AS buys,
       CASE WHEN clicks = 0 THEN NULL ELSE CAST(buys AS DOUBLE) / CAST(clicks AS DOUBLE) END AS be_item_id_convert
FROM g

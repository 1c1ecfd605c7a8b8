-- Clicks, buys and unlabelled clicks per item and local day and hour, over the deduplicated log.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
b AS (
  SELECT item_id, is_trade,
         CAST(day(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER) AS day,
         CAST(hour(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER) AS hour
  FROM log)
SELECT item_id, day, hour, CAST(count(*) AS BIGINT) AS clicks, CAST(sum(coalesce(is_trade, 0)) AS BIGINT) AS buys,
       CAST(count(*) FILTER (WHERE is_trade IS NULL) AS BIGINT) AS unlabelled
FROM b
GROUP BY item_id, day, hour

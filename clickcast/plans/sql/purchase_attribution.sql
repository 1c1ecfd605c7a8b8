-- A user's clicks in one first category since the last purchase there are a journey; it counts if a purchase ends it.
WITH clicks AS (
  SELECT *, TRY_CAST(string_split(item_category_list, ';')[2] AS BIGINT) AS first_category FROM (SELECT DISTINCT * FROM ad_clicks)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE is_trade = 1) OVER (PARTITION BY user_id, first_category ORDER BY context_timestamp, instance_id)
            - CASE WHEN is_trade = 1 THEN 1 ELSE 0 END AS journey
  FROM clicks),
parts AS (
  SELECT shop_id, count(*) AS clicks, count(*) FILTER (WHERE is_trade = 1) AS closed,
         sum(count(*)) OVER journeys AS all_clicks, sum(count(*) FILTER (WHERE is_trade = 1)) OVER journeys AS ended
  FROM numbered GROUP BY user_id, first_category, journey, shop_id
  WINDOW journeys AS (PARTITION BY user_id, first_category, journey))
SELECT shop_id, CAST(sum(closed) AS BIGINT) AS purchases, count(*) FILTER (WHERE closed = 0) AS assists, sum(clicks / CAST(all_clicks AS DOUBLE)) AS credit
FROM parts WHERE ended = 1 GROUP BY shop_id

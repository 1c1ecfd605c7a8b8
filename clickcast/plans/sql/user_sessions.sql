-- A user's clicks in time order; a gap of more than 900 seconds starts a new session.
WITH clicks AS (SELECT DISTINCT * FROM ({union_logs})),
marked AS (
  SELECT *, context_timestamp - lag(context_timestamp) OVER (PARTITION BY user_id ORDER BY context_timestamp) > 900 AS starts FROM clicks),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY context_timestamp) AS session FROM marked)
SELECT user_id, min(context_timestamp) AS session_start, max(context_timestamp) AS session_end, count(*) AS clicks,
       count(DISTINCT item_id) AS items, count(DISTINCT shop_id) AS shops, count(DISTINCT item_category_list) AS categories,
       count(*) FILTER (WHERE is_trade = 1) AS buys,
       min(context_timestamp) FILTER (WHERE is_trade = 1) - min(context_timestamp) AS seconds_to_buy
FROM numbered GROUP BY user_id, session

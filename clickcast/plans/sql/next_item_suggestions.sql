-- The ten items that most users clicked directly after an item, within 900 seconds.
WITH clicks AS (SELECT DISTINCT * FROM ({union_logs})),
following AS (
  SELECT user_id, item_id, lead(item_id) OVER user_clicks AS next_item_id, lead(context_timestamp) OVER user_clicks - context_timestamp AS seconds
  FROM clicks WINDOW user_clicks AS (PARTITION BY user_id ORDER BY context_timestamp, instance_id)),
pairs AS (
  SELECT item_id, next_item_id, count(DISTINCT user_id) AS users, count(*) AS moves
  FROM following WHERE seconds <= 900 AND item_id <> next_item_id GROUP BY item_id, next_item_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY users DESC, moves DESC, next_item_id) AS INTEGER) AS position,
       next_item_id, users, moves, moves / CAST(sum(moves) OVER (PARTITION BY item_id) AS DOUBLE) AS share
FROM pairs QUALIFY position <= 10

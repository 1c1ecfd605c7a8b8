-- Truncated average-rank positions over all the user's clicks.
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
       CAST((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + floor(((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, t) END) - 1) / 2) AS BIGINT) AS before_click,
       CAST((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) END) + floor(((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, t) END) - 1) / 2) AS BIGINT) AS after_click
FROM b

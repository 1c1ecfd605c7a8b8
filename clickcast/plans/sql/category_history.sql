-- Per (click, category): the user's strictly earlier and later clicks in that category.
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
ev AS (SELECT DISTINCT instance_id, user_id, t, TRY_CAST(c AS BIGINT) AS category_id
       FROM b, unnest(string_split(path, ';')[2:]) AS u(c)
       WHERE TRY_CAST(c AS BIGINT) IS NOT NULL)
SELECT r.instance_id, e.category_id,
       CAST(sum(CASE WHEN e.t < r.t THEN 1 ELSE 0 END) AS BIGINT) AS before_clicks,
       CAST(sum(CASE WHEN e.t > r.t THEN 1 ELSE 0 END) AS BIGINT) AS after_clicks
FROM b r JOIN ev e ON e.user_id = r.user_id
GROUP BY r.instance_id, e.category_id
HAVING sum(CASE WHEN e.t <> r.t THEN 1 ELSE 0 END) > 0

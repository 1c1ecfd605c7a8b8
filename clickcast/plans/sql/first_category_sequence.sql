-- Positions, gaps and 15-minute counts of a user's clicks within one first category.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
b AS (
  SELECT instance_id, user_id, item_category_list, context_timestamp AS t,
         TRY_CAST(string_split(item_category_list, ';')[2] AS BIGINT) AS c,
         (context_timestamp + 28800) // 86400 AS day
  FROM log),
g AS (SELECT user_id, t, count(DISTINCT item_category_list) AS g FROM b GROUP BY user_id, t),
w AS (
  SELECT b.*, g.g,
         count(*) OVER (PARTITION BY user_id, c, day, t) AS p,
         count(*) OVER (PARTITION BY user_id, c, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
         count(*) OVER (PARTITION BY user_id, c, day ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later,
         coalesce(t - lag(t) OVER (PARTITION BY user_id, c, day ORDER BY t, instance_id), -1) AS pre,
         coalesce(lead(t) OVER (PARTITION BY user_id, c, day ORDER BY t, instance_id) - t, -1) AS back,
         count(*) OVER (PARTITION BY user_id, c ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) AS before_15,
         count(*) OVER (PARTITION BY user_id, c ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) AS after_15
  FROM b JOIN g USING (user_id, t)
  WHERE c IS NOT NULL)
SELECT b.instance_id,
       CAST(earlier + (p - 1) // 2 AS BIGINT) AS before_click_kind_item,
       CAST(later + (p - 1) // 2 AS BIGINT) AS after_click_kind_item,
       CAST(CASE WHEN g <> 1 THEN 0 ELSE pre END AS BIGINT) AS pre_category_click_time,
       CAST(CASE WHEN g <> 1 THEN 0 ELSE back END AS BIGINT) AS back_category_click_time,
       CAST(before_15 AS BIGINT) AS first_category_15_before_times,
       CAST(after_15 AS BIGINT) AS first_category_15_after_times,
       CAST(before_15 + after_15 + g AS BIGINT) AS first_category_15_sliding_click_times
FROM b LEFT JOIN w USING (instance_id)

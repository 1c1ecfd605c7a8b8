-- Clicks, reach and conversion for every subset of day, first category, gender and age.
WITH clicks AS (
  SELECT *, CAST(day(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER) AS day,
         TRY_CAST(string_split(item_category_list, ';')[2] AS BIGINT) AS first_category
  FROM (SELECT DISTINCT * FROM ({union_logs})))
SELECT CAST(GROUPING(day, first_category, user_gender_id, user_age_level) AS INTEGER) AS totals_over,
       day, first_category, user_gender_id, user_age_level, count(*) AS clicks, count(DISTINCT user_id) AS users,
       count(DISTINCT item_id) AS items, count(is_trade) AS labelled_clicks, count(*) FILTER (WHERE is_trade = 1) AS purchases,
       count(*) FILTER (WHERE is_trade = 1) / nullif(CAST(count(is_trade) AS DOUBLE), 0) AS conversion
FROM clicks GROUP BY CUBE (day, first_category, user_gender_id, user_age_level)

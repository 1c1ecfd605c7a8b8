-- Whole-log clicks sharing each attribute value.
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
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id) END AS BIGINT) AS all_user_id_click_times,
       CAST(CASE WHEN user_star_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level) END AS BIGINT) AS all_user_star_level_click_times,
       CAST(CASE WHEN user_occupation_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id) END AS BIGINT) AS all_user_occupation_id_click_times,
       CAST(CASE WHEN user_age_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level) END AS BIGINT) AS all_user_age_level_click_times,
       CAST(CASE WHEN user_gender_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id) END AS BIGINT) AS all_user_gender_id_click_times,
       CAST(CASE WHEN shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY shop_id) END AS BIGINT) AS all_shop_id_click_times,
       CAST(CASE WHEN item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_brand_id) END AS BIGINT) AS all_item_brand_id_click_times,
       CAST(CASE WHEN item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_city_id) END AS BIGINT) AS all_item_city_id_click_times,
       CAST(CASE WHEN item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_id) END AS BIGINT) AS all_item_id_click_times,
       CAST(CASE WHEN first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY first_category) END AS BIGINT) AS all_first_category_click_times
FROM b

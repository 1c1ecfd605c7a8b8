-- Pair clicks as a share of either member's clicks.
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
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id) END AS DOUBLE) / CASE WHEN shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY shop_id) END AS all_user_id_to_shop_id_portition,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id) END AS DOUBLE) / CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id) END AS all_fan_user_id_to_shop_id_portition,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id) END AS DOUBLE) / CASE WHEN item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_brand_id) END AS all_user_id_to_item_brand_id_portition,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id) END AS DOUBLE) / CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id) END AS all_fan_user_id_to_item_brand_id_portition,
       CAST(CASE WHEN user_id IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_city_id) END AS DOUBLE) / CASE WHEN item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_city_id) END AS all_user_id_to_item_city_id_portition,
       CAST(CASE WHEN user_id IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_city_id) END AS DOUBLE) / CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id) END AS all_fan_user_id_to_item_city_id_portition,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id) END AS DOUBLE) / CASE WHEN item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_id) END AS all_user_id_to_item_id_portition,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id) END AS DOUBLE) / CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id) END AS all_fan_user_id_to_item_id_portition,
       CAST(CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category) END AS DOUBLE) / CASE WHEN first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY first_category) END AS all_user_id_to_first_category_portition,
       CAST(CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category) END AS DOUBLE) / CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id) END AS all_fan_user_id_to_first_category_portition,
       CAST(CASE WHEN user_star_level IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, shop_id) END AS DOUBLE) / CASE WHEN shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY shop_id) END AS all_user_star_level_to_shop_id_portition,
       CAST(CASE WHEN user_star_level IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, shop_id) END AS DOUBLE) / CASE WHEN user_star_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level) END AS all_fan_user_star_level_to_shop_id_portition,
       CAST(CASE WHEN user_star_level IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, item_brand_id) END AS DOUBLE) / CASE WHEN item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_brand_id) END AS all_user_star_level_to_item_brand_id_portition,
       CAST(CASE WHEN user_star_level IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, item_brand_id) END AS DOUBLE) / CASE WHEN user_star_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level) END AS all_fan_user_star_level_to_item_brand_id_portition,
       CAST(CASE WHEN user_star_level IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, item_city_id) END AS DOUBLE) / CASE WHEN item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_city_id) END AS all_user_star_level_to_item_city_id_portition,
       CAST(CASE WHEN user_star_level IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, item_city_id) END AS DOUBLE) / CASE WHEN user_star_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level) END AS all_fan_user_star_level_to_item_city_id_portition,
       CAST(CASE WHEN user_star_level IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, item_id) END AS DOUBLE) / CASE WHEN item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_id) END AS all_user_star_level_to_item_id_portition,
       CAST(CASE WHEN user_star_level IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, item_id) END AS DOUBLE) / CASE WHEN user_star_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level) END AS all_fan_user_star_level_to_item_id_portition,
       CAST(CASE WHEN user_star_level IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, first_category) END AS DOUBLE) / CASE WHEN first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY first_category) END AS all_user_star_level_to_first_category_portition,
       CAST(CASE WHEN user_star_level IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, first_category) END AS DOUBLE) / CASE WHEN user_star_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level) END AS all_fan_user_star_level_to_first_category_portition,
       CAST(CASE WHEN user_occupation_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, shop_id) END AS DOUBLE) / CASE WHEN shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY shop_id) END AS all_user_occupation_id_to_shop_id_portition,
       CAST(CASE WHEN user_occupation_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, shop_id) END AS DOUBLE) / CASE WHEN user_occupation_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id) END AS all_fan_user_occupation_id_to_shop_id_portition,
       CAST(CASE WHEN user_occupation_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, item_brand_id) END AS DOUBLE) / CASE WHEN item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_brand_id) END AS all_user_occupation_id_to_item_brand_id_portition,
       CAST(CASE WHEN user_occupation_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, item_brand_id) END AS DOUBLE) / CASE WHEN user_occupation_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id) END AS all_fan_user_occupation_id_to_item_brand_id_portition,
       CAST(CASE WHEN user_occupation_id IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, item_city_id) END AS DOUBLE) / CASE WHEN item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_city_id) END AS all_user_occupation_id_to_item_city_id_portition,
       CAST(CASE WHEN user_occupation_id IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, item_city_id) END AS DOUBLE) / CASE WHEN user_occupation_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id) END AS all_fan_user_occupation_id_to_item_city_id_portition,
       CAST(CASE WHEN user_occupation_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, item_id) END AS DOUBLE) / CASE WHEN item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_id) END AS all_user_occupation_id_to_item_id_portition,
       CAST(CASE WHEN user_occupation_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, item_id) END AS DOUBLE) / CASE WHEN user_occupation_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id) END AS all_fan_user_occupation_id_to_item_id_portition,
       CAST(CASE WHEN user_occupation_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, first_category) END AS DOUBLE) / CASE WHEN first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY first_category) END AS all_user_occupation_id_to_first_category_portition,
       CAST(CASE WHEN user_occupation_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, first_category) END AS DOUBLE) / CASE WHEN user_occupation_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id) END AS all_fan_user_occupation_id_to_first_category_portition,
       CAST(CASE WHEN user_age_level IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, shop_id) END AS DOUBLE) / CASE WHEN shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY shop_id) END AS all_user_age_level_to_shop_id_portition,
       CAST(CASE WHEN user_age_level IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, shop_id) END AS DOUBLE) / CASE WHEN user_age_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level) END AS all_fan_user_age_level_to_shop_id_portition,
       CAST(CASE WHEN user_age_level IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, item_brand_id) END AS DOUBLE) / CASE WHEN item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_brand_id) END AS all_user_age_level_to_item_brand_id_portition,
       CAST(CASE WHEN user_age_level IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, item_brand_id) END AS DOUBLE) / CASE WHEN user_age_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level) END AS all_fan_user_age_level_to_item_brand_id_portition,
       CAST(CASE WHEN user_age_level IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, item_city_id) END AS DOUBLE) / CASE WHEN item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_city_id) END AS all_user_age_level_to_item_city_id_portition,
       CAST(CASE WHEN user_age_level IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, item_city_id) END AS DOUBLE) / CASE WHEN user_age_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level) END AS all_fan_user_age_level_to_item_city_id_portition,
       CAST(CASE WHEN user_age_level IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, item_id) END AS DOUBLE) / CASE WHEN item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_id) END AS all_user_age_level_to_item_id_portition,
       CAST(CASE WHEN user_age_level IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, item_id) END AS DOUBLE) / CASE WHEN user_age_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level) END AS all_fan_user_age_level_to_item_id_portition,
       CAST(CASE WHEN user_age_level IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, first_category) END AS DOUBLE) / CASE WHEN first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY first_category) END AS all_user_age_level_to_first_category_portition,
       CAST(CASE WHEN user_age_level IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, first_category) END AS DOUBLE) / CASE WHEN user_age_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level) END AS all_fan_user_age_level_to_first_category_portition,
       CAST(CASE WHEN user_gender_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, shop_id) END AS DOUBLE) / CASE WHEN shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY shop_id) END AS all_user_gender_id_to_shop_id_portition,
       CAST(CASE WHEN user_gender_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, shop_id) END AS DOUBLE) / CASE WHEN user_gender_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id) END AS all_fan_user_gender_id_to_shop_id_portition,
       CAST(CASE WHEN user_gender_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, item_brand_id) END AS DOUBLE) / CASE WHEN item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_brand_id) END AS all_user_gender_id_to_item_brand_id_portition,
       CAST(CASE WHEN user_gender_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, item_brand_id) END AS DOUBLE) / CASE WHEN user_gender_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id) END AS all_fan_user_gender_id_to_item_brand_id_portition,
       CAST(CASE WHEN user_gender_id IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, item_city_id) END AS DOUBLE) / CASE WHEN item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_city_id) END AS all_user_gender_id_to_item_city_id_portition,
       CAST(CASE WHEN user_gender_id IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, item_city_id) END AS DOUBLE) / CASE WHEN user_gender_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id) END AS all_fan_user_gender_id_to_item_city_id_portition,
       CAST(CASE WHEN user_gender_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, item_id) END AS DOUBLE) / CASE WHEN item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_id) END AS all_user_gender_id_to_item_id_portition,
       CAST(CASE WHEN user_gender_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, item_id) END AS DOUBLE) / CASE WHEN user_gender_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id) END AS all_fan_user_gender_id_to_item_id_portition,
       CAST(CASE WHEN user_gender_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, first_category) END AS DOUBLE) / CASE WHEN first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY first_category) END AS all_user_gender_id_to_first_category_portition,
       CAST(CASE WHEN user_gender_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, first_category) END AS DOUBLE) / CASE WHEN user_gender_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id) END AS all_fan_user_gender_id_to_first_category_portition
FROM b

-- Per click of the log and score set B: 71 daily and whole-log key and pair counts and four daily shares.
WITH score_b AS (
WITH stripped AS (
  SELECT source_file, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS l FROM click_text),
split AS (
  SELECT source_file, line_no, regexp_split_to_array(l, '\s+') AS a FROM stripped WHERE l <> ''),
typed AS (
  SELECT source_file, line_no, len(a) AS n_fields,
         CASE WHEN regexp_full_match(a[1], '-?[0-9]+') THEN TRY_CAST(a[1] AS BIGINT) END AS instance_id,
         CASE WHEN regexp_full_match(a[2], '-?[0-9]+') THEN TRY_CAST(a[2] AS BIGINT) END AS item_id,
         a[3] AS item_category_list,
         a[4] AS item_property_list,
         CASE WHEN regexp_full_match(a[5], '-?[0-9]+') THEN TRY_CAST(a[5] AS BIGINT) END AS item_brand_id,
         CASE WHEN regexp_full_match(a[6], '-?[0-9]+') THEN TRY_CAST(a[6] AS BIGINT) END AS item_city_id,
         CASE WHEN regexp_full_match(a[7], '-?[0-9]+') THEN TRY_CAST(a[7] AS INTEGER) END AS item_price_level,
         CASE WHEN regexp_full_match(a[8], '-?[0-9]+') THEN TRY_CAST(a[8] AS INTEGER) END AS item_sales_level,
         CASE WHEN regexp_full_match(a[9], '-?[0-9]+') THEN TRY_CAST(a[9] AS INTEGER) END AS item_collected_level,
         CASE WHEN regexp_full_match(a[10], '-?[0-9]+') THEN TRY_CAST(a[10] AS INTEGER) END AS item_pv_level,
         CASE WHEN regexp_full_match(a[11], '-?[0-9]+') THEN TRY_CAST(a[11] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(a[12], '-?[0-9]+') THEN TRY_CAST(a[12] AS INTEGER) END AS user_gender_id,
         CASE WHEN regexp_full_match(a[13], '-?[0-9]+') THEN TRY_CAST(a[13] AS INTEGER) END AS user_age_level,
         CASE WHEN regexp_full_match(a[14], '-?[0-9]+') THEN TRY_CAST(a[14] AS INTEGER) END AS user_occupation_id,
         CASE WHEN regexp_full_match(a[15], '-?[0-9]+') THEN TRY_CAST(a[15] AS INTEGER) END AS user_star_level,
         CASE WHEN regexp_full_match(a[16], '-?[0-9]+') THEN TRY_CAST(a[16] AS BIGINT) END AS context_id,
         CASE WHEN regexp_full_match(a[17], '-?[0-9]+') THEN TRY_CAST(a[17] AS BIGINT) END AS context_timestamp,
         CASE WHEN regexp_full_match(a[18], '-?[0-9]+') THEN TRY_CAST(a[18] AS INTEGER) END AS context_page_id,
         a[19] AS predict_category_property,
         CASE WHEN regexp_full_match(a[20], '-?[0-9]+') THEN TRY_CAST(a[20] AS BIGINT) END AS shop_id,
         CASE WHEN regexp_full_match(a[21], '-?[0-9]+') THEN TRY_CAST(a[21] AS INTEGER) END AS shop_review_num_level,
         CASE WHEN regexp_full_match(a[22], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(a[22] AS DOUBLE) END AS shop_review_positive_rate,
         CASE WHEN regexp_full_match(a[23], '-?[0-9]+') THEN TRY_CAST(a[23] AS INTEGER) END AS shop_star_level,
         CASE WHEN regexp_full_match(a[24], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(a[24] AS DOUBLE) END AS shop_score_service,
         CASE WHEN regexp_full_match(a[25], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(a[25] AS DOUBLE) END AS shop_score_delivery,
         CASE WHEN regexp_full_match(a[26], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(a[26] AS DOUBLE) END AS shop_score_description
  FROM split WHERE a[1] <> 'instance_id'),
valid_lines AS (
  SELECT * FROM typed WHERE n_fields = 26 AND instance_id IS NOT NULL AND item_id IS NOT NULL AND item_category_list IS NOT NULL AND item_property_list IS NOT NULL AND item_brand_id IS NOT NULL AND item_city_id IS NOT NULL AND item_price_level IS NOT NULL AND item_sales_level IS NOT NULL AND item_collected_level IS NOT NULL AND item_pv_level IS NOT NULL AND user_id IS NOT NULL AND user_gender_id IS NOT NULL AND user_age_level IS NOT NULL AND user_occupation_id IS NOT NULL AND user_star_level IS NOT NULL AND context_id IS NOT NULL AND context_timestamp IS NOT NULL AND context_page_id IS NOT NULL AND predict_category_property IS NOT NULL AND shop_id IS NOT NULL AND shop_review_num_level IS NOT NULL AND shop_review_positive_rate IS NOT NULL AND shop_star_level IS NOT NULL AND shop_score_service IS NOT NULL AND shop_score_delivery IS NOT NULL AND shop_score_description IS NOT NULL)
SELECT DISTINCT instance_id, item_id, item_category_list, item_property_list, item_brand_id, item_city_id, item_price_level, item_sales_level, item_collected_level, item_pv_level, user_id, user_gender_id, user_age_level, user_occupation_id, user_star_level, context_id, context_timestamp, context_page_id, predict_category_property, shop_id, shop_review_num_level, shop_review_positive_rate, shop_star_level, shop_score_service, shop_score_delivery, shop_score_description
FROM valid_lines
),
stack AS (
  SELECT instance_id, context_timestamp, user_id, user_star_level, user_occupation_id, user_age_level, user_gender_id, shop_id, item_brand_id, item_city_id, item_id, item_category_list FROM (SELECT DISTINCT * FROM ad_clicks)
  UNION ALL
  SELECT instance_id, context_timestamp, user_id, user_star_level, user_occupation_id, user_age_level, user_gender_id, shop_id, item_brand_id, item_city_id, item_id, item_category_list FROM score_b),
b AS (
  SELECT *, (context_timestamp + 28800) // 86400 AS day_number,
         TRY_CAST(string_split(item_category_list, ';')[2] AS BIGINT) AS first_category
  FROM stack),
counted AS (
  SELECT instance_id,
         CAST(CASE WHEN day_number IS NULL OR user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_id) END AS BIGINT) AS be_curday_user_id_click,
         CAST(CASE WHEN day_number IS NULL OR user_star_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_star_level) END AS BIGINT) AS be_curday_user_star_level_click,
         CAST(CASE WHEN day_number IS NULL OR user_occupation_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_occupation_id) END AS BIGINT) AS be_curday_user_occupation_id_click,
         CAST(CASE WHEN day_number IS NULL OR user_age_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_age_level) END AS BIGINT) AS be_curday_user_age_level_click,
         CAST(CASE WHEN day_number IS NULL OR user_gender_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_gender_id) END AS BIGINT) AS be_curday_user_gender_id_click,
         CAST(CASE WHEN day_number IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, shop_id) END AS BIGINT) AS be_curday_shop_id_click,
         CAST(CASE WHEN day_number IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, item_brand_id) END AS BIGINT) AS be_curday_item_brand_id_click,
         CAST(CASE WHEN day_number IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, item_city_id) END AS BIGINT) AS be_curday_item_city_id_click,
         CAST(CASE WHEN day_number IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, item_id) END AS BIGINT) AS be_curday_item_id_click,
         CAST(CASE WHEN day_number IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, first_category) END AS BIGINT) AS be_curday_first_category_click,
         CAST(CASE WHEN day_number IS NULL OR user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_id, shop_id) END AS BIGINT) AS curday_user_id_click_shop_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_id, item_brand_id) END AS BIGINT) AS curday_user_id_click_item_brand_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_id IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_id, item_city_id) END AS BIGINT) AS curday_user_id_click_item_city_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_id, item_id) END AS BIGINT) AS curday_user_id_click_item_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_id, first_category) END AS BIGINT) AS curday_user_id_click_first_category_times,
         CAST(CASE WHEN day_number IS NULL OR user_star_level IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_star_level, shop_id) END AS BIGINT) AS curday_user_star_level_click_shop_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_star_level IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_star_level, item_brand_id) END AS BIGINT) AS curday_user_star_level_click_item_brand_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_star_level IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_star_level, item_city_id) END AS BIGINT) AS curday_user_star_level_click_item_city_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_star_level IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_star_level, item_id) END AS BIGINT) AS curday_user_star_level_click_item_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_star_level IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_star_level, first_category) END AS BIGINT) AS curday_user_star_level_click_first_category_times,
         CAST(CASE WHEN day_number IS NULL OR user_occupation_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_occupation_id, shop_id) END AS BIGINT) AS curday_user_occupation_id_click_shop_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_occupation_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_occupation_id, item_brand_id) END AS BIGINT) AS curday_user_occupation_id_click_item_brand_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_occupation_id IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_occupation_id, item_city_id) END AS BIGINT) AS curday_user_occupation_id_click_item_city_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_occupation_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_occupation_id, item_id) END AS BIGINT) AS curday_user_occupation_id_click_item_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_occupation_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_occupation_id, first_category) END AS BIGINT) AS curday_user_occupation_id_click_first_category_times,
         CAST(CASE WHEN day_number IS NULL OR user_age_level IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_age_level, shop_id) END AS BIGINT) AS curday_user_age_level_click_shop_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_age_level IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_age_level, item_brand_id) END AS BIGINT) AS curday_user_age_level_click_item_brand_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_age_level IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_age_level, item_city_id) END AS BIGINT) AS curday_user_age_level_click_item_city_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_age_level IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_age_level, item_id) END AS BIGINT) AS curday_user_age_level_click_item_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_age_level IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_age_level, first_category) END AS BIGINT) AS curday_user_age_level_click_first_category_times,
         CAST(CASE WHEN day_number IS NULL OR user_gender_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_gender_id, shop_id) END AS BIGINT) AS curday_user_gender_id_click_shop_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_gender_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_gender_id, item_brand_id) END AS BIGINT) AS curday_user_gender_id_click_item_brand_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_gender_id IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_gender_id, item_city_id) END AS BIGINT) AS curday_user_gender_id_click_item_city_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_gender_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_gender_id, item_id) END AS BIGINT) AS curday_user_gender_id_click_item_id_times,
         CAST(CASE WHEN day_number IS NULL OR user_gender_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number, user_gender_id, first_category) END AS BIGINT) AS curday_user_gender_id_click_first_category_times,
         CAST(CASE WHEN day_number IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day_number) END AS BIGINT) AS be_curday_all_click,
         CAST(CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id) END AS BIGINT) AS all_user_id_click_times,
         CAST(CASE WHEN user_star_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level) END AS BIGINT) AS all_user_star_level_click_times,
         CAST(CASE WHEN user_occupation_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id) END AS BIGINT) AS all_user_occupation_id_click_times,
         CAST(CASE WHEN user_age_level IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level) END AS BIGINT) AS all_user_age_level_click_times,
         CAST(CASE WHEN user_gender_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id) END AS BIGINT) AS all_user_gender_id_click_times,
         CAST(CASE WHEN shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY shop_id) END AS BIGINT) AS all_shop_id_click_times,
         CAST(CASE WHEN item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_brand_id) END AS BIGINT) AS all_item_brand_id_click_times,
         CAST(CASE WHEN item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_city_id) END AS BIGINT) AS all_item_city_id_click_times,
         CAST(CASE WHEN item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY item_id) END AS BIGINT) AS all_item_id_click_times,
         CAST(CASE WHEN first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY first_category) END AS BIGINT) AS all_first_category_click_times,
         CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id) END AS BIGINT) AS all_user_id_shop_id_click_times,
         CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id) END AS BIGINT) AS all_user_id_item_brand_id_click_times,
         CAST(CASE WHEN user_id IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_city_id) END AS BIGINT) AS all_user_id_item_city_id_click_times,
         CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id) END AS BIGINT) AS all_user_id_item_id_click_times,
         CAST(CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category) END AS BIGINT) AS all_user_id_first_category_click_times,
         CAST(CASE WHEN user_star_level IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, shop_id) END AS BIGINT) AS all_user_star_level_shop_id_click_times,
         CAST(CASE WHEN user_star_level IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, item_brand_id) END AS BIGINT) AS all_user_star_level_item_brand_id_click_times,
         CAST(CASE WHEN user_star_level IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, item_city_id) END AS BIGINT) AS all_user_star_level_item_city_id_click_times,
         CAST(CASE WHEN user_star_level IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, item_id) END AS BIGINT) AS all_user_star_level_item_id_click_times,
         CAST(CASE WHEN user_star_level IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_star_level, first_category) END AS BIGINT) AS all_user_star_level_first_category_click_times,
         CAST(CASE WHEN user_occupation_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, shop_id) END AS BIGINT) AS all_user_occupation_id_shop_id_click_times,
         CAST(CASE WHEN user_occupation_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, item_brand_id) END AS BIGINT) AS all_user_occupation_id_item_brand_id_click_times,
         CAST(CASE WHEN user_occupation_id IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, item_city_id) END AS BIGINT) AS all_user_occupation_id_item_city_id_click_times,
         CAST(CASE WHEN user_occupation_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, item_id) END AS BIGINT) AS all_user_occupation_id_item_id_click_times,
         CAST(CASE WHEN user_occupation_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_occupation_id, first_category) END AS BIGINT) AS all_user_occupation_id_first_category_click_times,
         CAST(CASE WHEN user_age_level IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, shop_id) END AS BIGINT) AS all_user_age_level_shop_id_click_times,
         CAST(CASE WHEN user_age_level IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, item_brand_id) END AS BIGINT) AS all_user_age_level_item_brand_id_click_times,
         CAST(CASE WHEN user_age_level IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, item_city_id) END AS BIGINT) AS all_user_age_level_item_city_id_click_times,
         CAST(CASE WHEN user_age_level IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, item_id) END AS BIGINT) AS all_user_age_level_item_id_click_times,
         CAST(CASE WHEN user_age_level IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_age_level, first_category) END AS BIGINT) AS all_user_age_level_first_category_click_times,
         CAST(CASE WHEN user_gender_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, shop_id) END AS BIGINT) AS all_user_gender_id_shop_id_click_times,
         CAST(CASE WHEN user_gender_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, item_brand_id) END AS BIGINT) AS all_user_gender_id_item_brand_id_click_times,
         CAST(CASE WHEN user_gender_id IS NULL OR item_city_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, item_city_id) END AS BIGINT) AS all_user_gender_id_item_city_id_click_times,
         CAST(CASE WHEN user_gender_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, item_id) END AS BIGINT) AS all_user_gender_id_item_id_click_times,
         CAST(CASE WHEN user_gender_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_gender_id, first_category) END AS BIGINT) AS all_user_gender_id_first_category_click_times
  FROM b)
SELECT instance_id, be_curday_user_id_click, be_curday_user_star_level_click, be_curday_user_occupation_id_click, be_curday_user_age_level_click, be_curday_user_gender_id_click, be_curday_shop_id_click, be_curday_item_brand_id_click, be_curday_item_city_id_click, be_curday_item_id_click, be_curday_first_category_click, curday_user_id_click_shop_id_times, curday_user_id_click_item_brand_id_times, curday_user_id_click_item_city_id_times, curday_user_id_click_item_id_times, curday_user_id_click_first_category_times, curday_user_star_level_click_shop_id_times, curday_user_star_level_click_item_brand_id_times, curday_user_star_level_click_item_city_id_times, curday_user_star_level_click_item_id_times, curday_user_star_level_click_first_category_times, curday_user_occupation_id_click_shop_id_times, curday_user_occupation_id_click_item_brand_id_times, curday_user_occupation_id_click_item_city_id_times, curday_user_occupation_id_click_item_id_times, curday_user_occupation_id_click_first_category_times, curday_user_age_level_click_shop_id_times, curday_user_age_level_click_item_brand_id_times, curday_user_age_level_click_item_city_id_times, curday_user_age_level_click_item_id_times, curday_user_age_level_click_first_category_times, curday_user_gender_id_click_shop_id_times, curday_user_gender_id_click_item_brand_id_times, curday_user_gender_id_click_item_city_id_times, curday_user_gender_id_click_item_id_times, curday_user_gender_id_click_first_category_times, be_curday_all_click, all_user_id_click_times, all_user_star_level_click_times, all_user_occupation_id_click_times, all_user_age_level_click_times, all_user_gender_id_click_times, all_shop_id_click_times, all_item_brand_id_click_times, all_item_city_id_click_times, all_item_id_click_times, all_first_category_click_times, all_user_id_shop_id_click_times, all_user_id_item_brand_id_click_times, all_user_id_item_city_id_click_times, all_user_id_item_id_click_times, all_user_id_first_category_click_times, all_user_star_level_shop_id_click_times, all_user_star_level_item_brand_id_click_times, all_user_star_level_item_city_id_click_times, all_user_star_level_item_id_click_times, all_user_star_level_first_category_click_times, all_user_occupation_id_shop_id_click_times, all_user_occupation_id_item_brand_id_click_times, all_user_occupation_id_item_city_id_click_times, all_user_occupation_id_item_id_click_times, all_user_occupation_id_first_category_click_times, all_user_age_level_shop_id_click_times, all_user_age_level_item_brand_id_click_times, all_user_age_level_item_city_id_click_times, all_user_age_level_item_id_click_times, all_user_age_level_first_category_click_times, all_user_gender_id_shop_id_click_times, all_user_gender_id_item_brand_id_click_times, all_user_gender_id_item_city_id_click_times, all_user_gender_id_item_id_click_times, all_user_gender_id_first_category_click_times,
       CASE WHEN be_curday_all_click = 0 THEN NULL ELSE CAST(be_curday_shop_id_click AS DOUBLE) / CAST(be_curday_all_click AS DOUBLE) END AS be_curday_shop_id_portition,
       CASE WHEN be_curday_all_click = 0 THEN NULL ELSE CAST(be_curday_item_brand_id_click AS DOUBLE) / CAST(be_curday_all_click AS DOUBLE) END AS be_curday_item_brand_id_portition,
       CASE WHEN be_curday_all_click = 0 THEN NULL ELSE CAST(be_curday_item_id_click AS DOUBLE) / CAST(be_curday_all_click AS DOUBLE) END AS be_curday_item_id_portition,
       CASE WHEN be_curday_all_click = 0 THEN NULL ELSE CAST(be_curday_first_category_click AS DOUBLE) / CAST(be_curday_all_click AS DOUBLE) END AS be_curday_first_category_portition
FROM counted

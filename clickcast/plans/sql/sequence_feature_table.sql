-- Per click of the log and score set B: the 60 per-user sequence features (same-second distinct
-- counts, time percentiles overall and per day, guarded gaps, daily positions, centred and
-- trailing counts).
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
log AS (
  SELECT * FROM (SELECT DISTINCT * FROM ad_clicks)
  UNION ALL BY NAME
  SELECT *, CAST(NULL AS INTEGER) AS is_trade FROM score_b),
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
d AS (SELECT user_id, t,
             count(DISTINCT item_category_list) AS distinct_paths, count(DISTINCT shop_id) AS distinct_shops,
             count(DISTINCT item_id) AS distinct_items, count(DISTINCT item_brand_id) AS distinct_brands,
             count(DISTINCT instance_id) AS distinct_clicks
      FROM b GROUP BY user_id, t),
bd AS (SELECT * FROM b JOIN d USING (user_id, t))
SELECT instance_id,
       CAST(distinct_paths AS BIGINT) AS user_same_time_firstcategory_counts,
       CAST(distinct_shops AS BIGINT) AS user_same_time_shop_counts,
       CAST(distinct_items AS BIGINT) AS user_same_time_item_counts,
       CAST(distinct_brands AS BIGINT) AS user_same_time_brand_counts,
       CAST(distinct_clicks AS BIGINT) AS sametime_click_times,
       CAST(((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id) END) AS DOUBLE) AS user_time_rank,
       CAST(((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id) END) AS DOUBLE) AS user_item_time_rank,
       CAST(((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id) END) AS DOUBLE) AS user_shop_time_rank,
       CAST(((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path) END) AS DOUBLE) AS user_catelist_time_rank,
       CAST(((CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category) END) AS DOUBLE) AS user_cate1_time_rank,
       CAST(((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, day, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, day) END) AS DOUBLE) AS user_time_rank_today,
       CAST(((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, day, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, day) END) AS DOUBLE) AS user_item_time_rank_today,
       CAST(((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, day, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, day) END) AS DOUBLE) AS user_shop_time_rank_today,
       CAST(((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path, day, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path, day) END) AS DOUBLE) AS user_catelist_time_rank_today,
       CAST(((CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + ((CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category, day, t) END) + 1) / 2.0) / (CASE WHEN user_id IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, first_category, day) END) AS DOUBLE) AS user_cate1_time_rank_today,
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE CASE WHEN distinct_clicks <> 1 THEN 0 ELSE coalesce(t - lag(t) OVER (PARTITION BY user_id, day ORDER BY t, instance_id), -1) END END AS BIGINT) AS pre_click_time,
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE CASE WHEN distinct_clicks <> 1 THEN 0 ELSE coalesce(lead(t) OVER (PARTITION BY user_id, day ORDER BY t, instance_id) - t, -1) END END AS BIGINT) AS back_click_time,
       CAST(CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE CASE WHEN distinct_paths <> 1 THEN 0 ELSE coalesce(t - lag(t) OVER (PARTITION BY user_id, path, day ORDER BY t, instance_id), -1) END END AS BIGINT) AS pre_category_click_time,
       CAST(CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE CASE WHEN distinct_paths <> 1 THEN 0 ELSE coalesce(lead(t) OVER (PARTITION BY user_id, path, day ORDER BY t, instance_id) - t, -1) END END AS BIGINT) AS back_category_click_time,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE coalesce(t - lag(t) OVER (PARTITION BY user_id, item_id, day ORDER BY t, instance_id), -1) END AS BIGINT) AS pre_item_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE coalesce(lead(t) OVER (PARTITION BY user_id, item_id, day ORDER BY t, instance_id) - t, -1) END AS BIGINT) AS back_item_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE CASE WHEN distinct_shops <> 1 THEN 0 ELSE coalesce(t - lag(t) OVER (PARTITION BY user_id, shop_id, day ORDER BY t, instance_id), -1) END END AS BIGINT) AS pre_shop_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE CASE WHEN distinct_shops <> 1 THEN 0 ELSE coalesce(lead(t) OVER (PARTITION BY user_id, shop_id, day ORDER BY t, instance_id) - t, -1) END END AS BIGINT) AS back_shop_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE CASE WHEN distinct_brands <> 1 THEN 0 ELSE coalesce(t - lag(t) OVER (PARTITION BY user_id, item_brand_id, day ORDER BY t, instance_id), -1) END END AS BIGINT) AS pre_item_brand_id_click_time,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE CASE WHEN distinct_brands <> 1 THEN 0 ELSE coalesce(lead(t) OVER (PARTITION BY user_id, item_brand_id, day ORDER BY t, instance_id) - t, -1) END END AS BIGINT) AS back_item_brand_id_click_time,
       CAST((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + floor(((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, day, t) END) - 1) / 2) AS BIGINT) AS before_click,
       CAST((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, day ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) END) + floor(((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, day, t) END) - 1) / 2) AS BIGINT) AS after_click,
       CAST((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + floor(((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, day, t) END) - 1) / 2) AS BIGINT) AS before_click_item_id,
       CAST((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, day ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) END) + floor(((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id, day, t) END) - 1) / 2) AS BIGINT) AS after_click_item_id,
       CAST((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + floor(((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path, day, t) END) - 1) / 2) AS BIGINT) AS before_click_kind_item,
       CAST((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path, day ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) END) + floor(((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path, day, t) END) - 1) / 2) AS BIGINT) AS after_click_kind_item,
       CAST((CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + floor(((CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id, day, t) END) - 1) / 2) AS BIGINT) AS before_click_brand_item,
       CAST((CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id, day ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) END) + floor(((CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id, day, t) END) - 1) / 2) AS BIGINT) AS after_click_brand_item,
       CAST((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, day ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) + floor(((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, day, t) END) - 1) / 2) AS BIGINT) AS before_click_shop_item,
       CAST((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, day ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) END) + floor(((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id, day, t) END) - 1) / 2) AS BIGINT) AS after_click_shop_item,
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS before_15_times,
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END AS BIGINT) AS after_15_times,
       CAST((CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END) + (CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END) + distinct_clicks AS BIGINT) AS sliding_15_click_times,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS shop_15_before_times,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END AS BIGINT) AS shop_15_after_times,
       CAST((CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END) + (CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END) + distinct_shops AS BIGINT) AS shop_15_sliding_click_times,
       CAST(CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS first_category_15_before_times,
       CAST(CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END AS BIGINT) AS first_category_15_after_times,
       CAST((CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END) + (CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END) + distinct_paths AS BIGINT) AS first_category_15_sliding_click_times,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS item_id_15_before_times,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END AS BIGINT) AS item_id_15_after_times,
       CAST((CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END) + (CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END) + distinct_items AS BIGINT) AS item_id_15_sliding_click_times,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS item_brand_id_15_before_times,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END AS BIGINT) AS item_brand_id_15_after_times,
       CAST((CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id ORDER BY t RANGE BETWEEN 900 PRECEDING AND 1 PRECEDING) END) + (CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 900 FOLLOWING) END) + distinct_brands AS BIGINT) AS item_brand_id_15_sliding_click_times,
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS before_3600_times,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS shop_3600_before_times,
       CAST(CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS first_category_3600_before_times,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS item_id_3600_before_times,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS item_brand_id_3600_before_times,
       CAST(CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS before_10800_times,
       CAST(CASE WHEN user_id IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, shop_id ORDER BY t RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS shop_10800_before_times,
       CAST(CASE WHEN user_id IS NULL OR path IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, path ORDER BY t RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS first_category_10800_before_times,
       CAST(CASE WHEN user_id IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_id ORDER BY t RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS item_id_10800_before_times,
       CAST(CASE WHEN user_id IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id, item_brand_id ORDER BY t RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING) END AS BIGINT) AS item_brand_id_10800_before_times
FROM bd

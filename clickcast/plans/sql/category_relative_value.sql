-- Levels relative to their first-category mean.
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
       CAST(CASE WHEN first_category IS NULL THEN NULL ELSE avg(item_price_level) OVER (PARTITION BY first_category) END AS DOUBLE) AS item_price_level_mean,
       CASE WHEN (CASE WHEN first_category IS NULL THEN NULL ELSE avg(item_price_level) OVER (PARTITION BY first_category) END) = 0 THEN NULL ELSE item_price_level / (CASE WHEN first_category IS NULL THEN NULL ELSE avg(item_price_level) OVER (PARTITION BY first_category) END) END AS portition_item_price_level,
       CAST(CASE WHEN first_category IS NULL THEN NULL ELSE avg(item_sales_level) OVER (PARTITION BY first_category) END AS DOUBLE) AS item_sales_level_mean,
       CASE WHEN (CASE WHEN first_category IS NULL THEN NULL ELSE avg(item_sales_level) OVER (PARTITION BY first_category) END) = 0 THEN NULL ELSE item_sales_level / (CASE WHEN first_category IS NULL THEN NULL ELSE avg(item_sales_level) OVER (PARTITION BY first_category) END) END AS portition_item_sales_level,
       CAST(CASE WHEN first_category IS NULL THEN NULL ELSE avg(item_collected_level) OVER (PARTITION BY first_category) END AS DOUBLE) AS item_collected_level_mean,
       CASE WHEN (CASE WHEN first_category IS NULL THEN NULL ELSE avg(item_collected_level) OVER (PARTITION BY first_category) END) = 0 THEN NULL ELSE item_collected_level / (CASE WHEN first_category IS NULL THEN NULL ELSE avg(item_collected_level) OVER (PARTITION BY first_category) END) END AS portition_item_collected_level,
       CAST(CASE WHEN first_category IS NULL THEN NULL ELSE avg(item_pv_level) OVER (PARTITION BY first_category) END AS DOUBLE) AS item_pv_level_mean,
       CASE WHEN (CASE WHEN first_category IS NULL THEN NULL ELSE avg(item_pv_level) OVER (PARTITION BY first_category) END) = 0 THEN NULL ELSE item_pv_level / (CASE WHEN first_category IS NULL THEN NULL ELSE avg(item_pv_level) OVER (PARTITION BY first_category) END) END AS portition_item_pv_level,
       CAST(CASE WHEN first_category IS NULL THEN NULL ELSE avg(shop_review_num_level) OVER (PARTITION BY first_category) END AS DOUBLE) AS shop_review_num_level_mean,
       CASE WHEN (CASE WHEN first_category IS NULL THEN NULL ELSE avg(shop_review_num_level) OVER (PARTITION BY first_category) END) = 0 THEN NULL ELSE shop_review_num_level / (CASE WHEN first_category IS NULL THEN NULL ELSE avg(shop_review_num_level) OVER (PARTITION BY first_category) END) END AS portition_shop_review_num_level,
       CAST(CASE WHEN first_category IS NULL THEN NULL ELSE avg(shop_star_level) OVER (PARTITION BY first_category) END AS DOUBLE) AS shop_star_level_mean,
       CASE WHEN (CASE WHEN first_category IS NULL THEN NULL ELSE avg(shop_star_level) OVER (PARTITION BY first_category) END) = 0 THEN NULL ELSE shop_star_level / (CASE WHEN first_category IS NULL THEN NULL ELSE avg(shop_star_level) OVER (PARTITION BY first_category) END) END AS portition_shop_star_level
FROM b

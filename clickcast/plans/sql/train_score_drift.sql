-- Distribution of 17 attributes among training rows and rows to score.
WITH clicks AS (SELECT DISTINCT * FROM ({union_logs})),
roles AS (
  SELECT *, TRY_CAST(string_split(item_category_list, ';')[2] AS BIGINT) AS first_category,
         CASE WHEN is_trade IS NULL THEN 'score' WHEN extract(day FROM to_timestamp(context_timestamp + 28800) AT TIME ZONE 'UTC') <> 6 THEN 'train' END AS role
  FROM clicks),
pairs AS (
  SELECT role, unnest([{'a': 'user_id', 'v': user_id::VARCHAR}, {'a': 'item_id', 'v': item_id::VARCHAR}, {'a': 'shop_id', 'v': shop_id::VARCHAR},
    {'a': 'item_brand_id', 'v': item_brand_id::VARCHAR}, {'a': 'item_city_id', 'v': item_city_id::VARCHAR},
    {'a': 'item_price_level', 'v': item_price_level::VARCHAR}, {'a': 'item_sales_level', 'v': item_sales_level::VARCHAR},
    {'a': 'item_collected_level', 'v': item_collected_level::VARCHAR}, {'a': 'item_pv_level', 'v': item_pv_level::VARCHAR},
    {'a': 'user_gender_id', 'v': user_gender_id::VARCHAR}, {'a': 'user_age_level', 'v': user_age_level::VARCHAR},
    {'a': 'user_occupation_id', 'v': user_occupation_id::VARCHAR}, {'a': 'user_star_level', 'v': user_star_level::VARCHAR},
    {'a': 'context_page_id', 'v': context_page_id::VARCHAR}, {'a': 'shop_review_num_level', 'v': shop_review_num_level::VARCHAR},
    {'a': 'shop_star_level', 'v': shop_star_level::VARCHAR}, {'a': 'first_category', 'v': first_category::VARCHAR}]) AS p
  FROM roles WHERE role IS NOT NULL),
counts AS (
  SELECT p.a AS attribute, p.v AS value, count(*) FILTER (WHERE role = 'train') AS t, count(*) FILTER (WHERE role = 'score') AS s
  FROM pairs GROUP BY ALL),
totals AS (SELECT count(*) FILTER (WHERE role = 'train') AS all_t, count(*) FILTER (WHERE role = 'score') AS all_s FROM roles)
SELECT attribute, count(*) FILTER (WHERE t > 0) AS train_values, count(*) FILTER (WHERE s > 0) AS score_values,
       coalesce(sum(s) FILTER (WHERE t = 0), 0) / any_value(all_s) AS unseen_share,
       sum(abs(t / all_t - s / all_s)) / 2 AS distance
FROM counts, totals GROUP BY attribute

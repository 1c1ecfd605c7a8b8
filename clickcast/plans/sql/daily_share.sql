-- Share of the day's clicks per shop, brand, item and first category.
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
       CAST(CASE WHEN day IS NULL OR shop_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day, shop_id) END AS DOUBLE) / count(*) OVER (PARTITION BY day) AS be_curday_shop_id_portition,
       CAST(CASE WHEN day IS NULL OR item_brand_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day, item_brand_id) END AS DOUBLE) / count(*) OVER (PARTITION BY day) AS be_curday_item_brand_id_portition,
       CAST(CASE WHEN day IS NULL OR item_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day, item_id) END AS DOUBLE) / count(*) OVER (PARTITION BY day) AS be_curday_item_id_portition,
       CAST(CASE WHEN day IS NULL OR first_category IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY day, first_category) END AS DOUBLE) / count(*) OVER (PARTITION BY day) AS be_curday_first_category_portition
FROM b

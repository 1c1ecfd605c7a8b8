-- Validation counts over the click table as stored.
WITH d AS (SELECT DISTINCT * FROM ad_clicks)
SELECT
  CAST((SELECT count(*) FROM ad_clicks) AS BIGINT) AS total_rows,
  CAST((SELECT count(*) FROM d) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM ad_clicks) - (SELECT count(*) FROM d) AS BIGINT) AS repeated_rows,
  CAST((SELECT count(*) FROM (SELECT instance_id FROM d GROUP BY instance_id HAVING count(*) > 1)) AS BIGINT)
    AS conflicting_ids,
  CAST((SELECT count(*) FROM ad_clicks WHERE is_trade IS NULL) AS BIGINT) AS unlabelled_rows,
  CAST((SELECT count(*) FROM ad_clicks WHERE is_trade IS NOT NULL AND is_trade NOT IN (0, 1)) AS BIGINT)
    AS bad_labels,
  CAST((SELECT count(*) FROM ad_clicks WHERE item_sales_level = -1) AS BIGINT) AS sales_unknown,
  CAST((SELECT count(*) FROM ad_clicks WHERE item_brand_id = -1) AS BIGINT) AS brand_unknown,
  CAST((SELECT count(*) FROM ad_clicks
        WHERE context_timestamp < 1535644800 OR context_timestamp > 1536335999) AS BIGINT) AS out_of_span,
  CAST((SELECT count(DISTINCT user_id) FROM ad_clicks) AS BIGINT) AS users,
  CAST((SELECT count(DISTINCT item_id) FROM ad_clicks) AS BIGINT) AS items,
  CAST((SELECT count(DISTINCT shop_id) FROM ad_clicks) AS BIGINT) AS shops

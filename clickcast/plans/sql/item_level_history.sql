-- Periods in which none of an item's four levels changed; an unknown level takes the nearest earlier value, else the next.
WITH clicks AS (
  SELECT *, CAST(make_timestamp((context_timestamp + 28800) * 1000000) AS DATE) AS date FROM (SELECT DISTINCT * FROM ({union_logs}))),
days AS (
  SELECT item_id, date, count(*) AS clicks, nullif(max(item_price_level), -1) AS price, nullif(max(item_sales_level), -1) AS sales,
         nullif(max(item_collected_level), -1) AS collected, nullif(max(item_pv_level), -1) AS pv
  FROM clicks GROUP BY item_id, date),
known AS (
  SELECT item_id, date, clicks,
         coalesce(last_value(price IGNORE NULLS) OVER earlier, first_value(price IGNORE NULLS) OVER later, -1) AS price,
         coalesce(last_value(sales IGNORE NULLS) OVER earlier, first_value(sales IGNORE NULLS) OVER later, -1) AS sales,
         coalesce(last_value(collected IGNORE NULLS) OVER earlier, first_value(collected IGNORE NULLS) OVER later, -1) AS collected,
         coalesce(last_value(pv IGNORE NULLS) OVER earlier, first_value(pv IGNORE NULLS) OVER later, -1) AS pv
  FROM days
  WINDOW earlier AS (PARTITION BY item_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         later AS (PARTITION BY item_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
marked AS (
  SELECT *, coalesce(lag((price, sales, collected, pv)) OVER (PARTITION BY item_id ORDER BY date) = (price, sales, collected, pv), false) AS same
  FROM known),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY item_id ORDER BY date) AS period FROM marked)
SELECT item_id, min(date) AS valid_from, CAST(lead(min(date)) OVER (PARTITION BY item_id ORDER BY period) - 1 AS DATE) AS valid_to,
       min(price) AS item_price_level, min(sales) AS item_sales_level, min(collected) AS item_collected_level, min(pv) AS item_pv_level,
       CAST(sum(clicks) AS BIGINT) AS clicks
FROM numbered GROUP BY item_id, period

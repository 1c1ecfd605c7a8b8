-- price / sales and sales / shop star; -1 when sales is -1, null on a zero divisor.
WITH log AS (SELECT DISTINCT * FROM ad_clicks)
SELECT instance_id,
       CASE WHEN item_sales_level = -1 THEN -1.0
            WHEN item_sales_level = 0 THEN NULL
            ELSE CAST(item_price_level AS DOUBLE) / item_sales_level END AS price_sale_rate,
       CASE WHEN item_sales_level = -1 THEN -1.0
            WHEN shop_star_level = 0 THEN NULL
            ELSE CAST(item_sales_level AS DOUBLE) / shop_star_level END AS sale_star_rate
FROM log

-- Sales level times positive review rate, on raw values.
WITH log AS (SELECT DISTINCT * FROM ad_clicks)
SELECT instance_id, item_sales_level * shop_review_positive_rate AS good_review_num FROM log

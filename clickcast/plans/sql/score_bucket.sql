-- Shop rate and score buckets: 1 -> 10, 0.95 + 0.005k -> k, -1 -> -1, else null.
WITH log AS (SELECT DISTINCT * FROM ad_clicks)
SELECT instance_id,
       CAST(CASE WHEN shop_review_positive_rate = 1 THEN 10 WHEN shop_review_positive_rate >= CAST('0.995' AS DOUBLE) THEN 9 WHEN shop_review_positive_rate >= CAST('0.99' AS DOUBLE) THEN 8 WHEN shop_review_positive_rate >= CAST('0.985' AS DOUBLE) THEN 7 WHEN shop_review_positive_rate >= CAST('0.98' AS DOUBLE) THEN 6 WHEN shop_review_positive_rate >= CAST('0.975' AS DOUBLE) THEN 5 WHEN shop_review_positive_rate >= CAST('0.97' AS DOUBLE) THEN 4 WHEN shop_review_positive_rate >= CAST('0.965' AS DOUBLE) THEN 3 WHEN shop_review_positive_rate >= CAST('0.96' AS DOUBLE) THEN 2 WHEN shop_review_positive_rate >= CAST('0.955' AS DOUBLE) THEN 1 WHEN shop_review_positive_rate >= CAST('0.95' AS DOUBLE) THEN 0 WHEN shop_review_positive_rate = -1 THEN -1 END AS INTEGER) AS shop_review_positive_rate_bucket,
       CAST(CASE WHEN shop_score_service = 1 THEN 10 WHEN shop_score_service >= CAST('0.995' AS DOUBLE) THEN 9 WHEN shop_score_service >= CAST('0.99' AS DOUBLE) THEN 8 WHEN shop_score_service >= CAST('0.985' AS DOUBLE) THEN 7 WHEN shop_score_service >= CAST('0.98' AS DOUBLE) THEN 6 WHEN shop_score_service >= CAST('0.975' AS DOUBLE) THEN 5 WHEN shop_score_service >= CAST('0.97' AS DOUBLE) THEN 4 WHEN shop_score_service >= CAST('0.965' AS DOUBLE) THEN 3 WHEN shop_score_service >= CAST('0.96' AS DOUBLE) THEN 2 WHEN shop_score_service >= CAST('0.955' AS DOUBLE) THEN 1 WHEN shop_score_service >= CAST('0.95' AS DOUBLE) THEN 0 WHEN shop_score_service = -1 THEN -1 END AS INTEGER) AS shop_score_service_bucket,
       CAST(CASE WHEN shop_score_delivery = 1 THEN 10 WHEN shop_score_delivery >= CAST('0.995' AS DOUBLE) THEN 9 WHEN shop_score_delivery >= CAST('0.99' AS DOUBLE) THEN 8 WHEN shop_score_delivery >= CAST('0.985' AS DOUBLE) THEN 7 WHEN shop_score_delivery >= CAST('0.98' AS DOUBLE) THEN 6 WHEN shop_score_delivery >= CAST('0.975' AS DOUBLE) THEN 5 WHEN shop_score_delivery >= CAST('0.97' AS DOUBLE) THEN 4 WHEN shop_score_delivery >= CAST('0.965' AS DOUBLE) THEN 3 WHEN shop_score_delivery >= CAST('0.96' AS DOUBLE) THEN 2 WHEN shop_score_delivery >= CAST('0.955' AS DOUBLE) THEN 1 WHEN shop_score_delivery >= CAST('0.95' AS DOUBLE) THEN 0 WHEN shop_score_delivery = -1 THEN -1 END AS INTEGER) AS shop_score_delivery_bucket,
       CAST(CASE WHEN shop_score_description = 1 THEN 10 WHEN shop_score_description >= CAST('0.995' AS DOUBLE) THEN 9 WHEN shop_score_description >= CAST('0.99' AS DOUBLE) THEN 8 WHEN shop_score_description >= CAST('0.985' AS DOUBLE) THEN 7 WHEN shop_score_description >= CAST('0.98' AS DOUBLE) THEN 6 WHEN shop_score_description >= CAST('0.975' AS DOUBLE) THEN 5 WHEN shop_score_description >= CAST('0.97' AS DOUBLE) THEN 4 WHEN shop_score_description >= CAST('0.965' AS DOUBLE) THEN 3 WHEN shop_score_description >= CAST('0.96' AS DOUBLE) THEN 2 WHEN shop_score_description >= CAST('0.955' AS DOUBLE) THEN 1 WHEN shop_score_description >= CAST('0.95' AS DOUBLE) THEN 0 WHEN shop_score_description = -1 THEN -1 END AS INTEGER) AS shop_score_description_bucket
FROM log

-- Per click of the log and score set B: leave-own-hour-out morning conversion rates for eleven keys, sales level repaired per item and day.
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
  SELECT instance_id, context_timestamp, item_id, shop_id, item_brand_id, user_star_level, user_gender_id, user_occupation_id, user_age_level, item_collected_level, item_pv_level, item_price_level, item_sales_level, is_trade
  FROM (SELECT DISTINCT * FROM ad_clicks)
  UNION ALL
  SELECT instance_id, context_timestamp, item_id, shop_id, item_brand_id, user_star_level, user_gender_id, user_occupation_id, user_age_level, item_collected_level, item_pv_level, item_price_level, item_sales_level, CAST(NULL AS INTEGER) AS is_trade
  FROM score_b),
b AS (
  SELECT * REPLACE (CAST(max(item_sales_level) OVER (PARTITION BY item_id, day) AS INTEGER) AS item_sales_level)
  FROM (SELECT *, CAST(day(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER) AS day,
               CAST(hour(make_timestamp((context_timestamp + 28800) * 1000000)) AS INTEGER) AS hour,
               coalesce(is_trade, 0) AS buy
        FROM stack)),
h0 AS (SELECT day, shop_id, hour, count(*) AS c, sum(buy) AS bb FROM b GROUP BY day, shop_id, hour),
m0 AS (SELECT day, shop_id, coalesce(sum(CASE WHEN hour < 12 THEN bb END), 0) AS bsum,
              coalesce(sum(CASE WHEN hour < 12 THEN c END), 0) AS csum FROM h0 GROUP BY day, shop_id),
r0 AS (SELECT h0.day, h0.shop_id, h0.hour,
              CASE WHEN h0.hour < 12 THEN
                     CASE WHEN m0.csum - h0.c = 0 THEN -1.0 ELSE CAST(m0.bsum - h0.bb AS DOUBLE) / (m0.csum - h0.c) END
                   ELSE CASE WHEN m0.csum = 0 THEN -1.0 ELSE CAST(m0.bsum AS DOUBLE) / m0.csum END END AS rate
       FROM h0 JOIN m0 ON h0.day = m0.day AND h0.shop_id = m0.shop_id),
h1 AS (SELECT day, item_brand_id, hour, count(*) AS c, sum(buy) AS bb FROM b GROUP BY day, item_brand_id, hour),
m1 AS (SELECT day, item_brand_id, coalesce(sum(CASE WHEN hour < 12 THEN bb END), 0) AS bsum,
              coalesce(sum(CASE WHEN hour < 12 THEN c END), 0) AS csum FROM h1 GROUP BY day, item_brand_id),
r1 AS (SELECT h1.day, h1.item_brand_id, h1.hour,
              CASE WHEN h1.hour < 12 THEN
                     CASE WHEN m1.csum - h1.c = 0 THEN -1.0 ELSE CAST(m1.bsum - h1.bb AS DOUBLE) / (m1.csum - h1.c) END
                   ELSE CASE WHEN m1.csum = 0 THEN -1.0 ELSE CAST(m1.bsum AS DOUBLE) / m1.csum END END AS rate
       FROM h1 JOIN m1 ON h1.day = m1.day AND h1.item_brand_id = m1.item_brand_id),
h2 AS (SELECT day, user_star_level, hour, count(*) AS c, sum(buy) AS bb FROM b GROUP BY day, user_star_level, hour),
m2 AS (SELECT day, user_star_level, coalesce(sum(CASE WHEN hour < 12 THEN bb END), 0) AS bsum,
              coalesce(sum(CASE WHEN hour < 12 THEN c END), 0) AS csum FROM h2 GROUP BY day, user_star_level),
r2 AS (SELECT h2.day, h2.user_star_level, h2.hour,
              CASE WHEN h2.hour < 12 THEN
                     CASE WHEN m2.csum - h2.c = 0 THEN -1.0 ELSE CAST(m2.bsum - h2.bb AS DOUBLE) / (m2.csum - h2.c) END
                   ELSE CASE WHEN m2.csum = 0 THEN -1.0 ELSE CAST(m2.bsum AS DOUBLE) / m2.csum END END AS rate
       FROM h2 JOIN m2 ON h2.day = m2.day AND h2.user_star_level = m2.user_star_level),
h3 AS (SELECT day, user_gender_id, hour, count(*) AS c, sum(buy) AS bb FROM b GROUP BY day, user_gender_id, hour),
m3 AS (SELECT day, user_gender_id, coalesce(sum(CASE WHEN hour < 12 THEN bb END), 0) AS bsum,
              coalesce(sum(CASE WHEN hour < 12 THEN c END), 0) AS csum FROM h3 GROUP BY day, user_gender_id),
r3 AS (SELECT h3.day, h3.user_gender_id, h3.hour,
              CASE WHEN h3.hour < 12 THEN
                     CASE WHEN m3.csum - h3.c = 0 THEN -1.0 ELSE CAST(m3.bsum - h3.bb AS DOUBLE) / (m3.csum - h3.c) END
                   ELSE CASE WHEN m3.csum = 0 THEN -1.0 ELSE CAST(m3.bsum AS DOUBLE) / m3.csum END END AS rate
       FROM h3 JOIN m3 ON h3.day = m3.day AND h3.user_gender_id = m3.user_gender_id),
h4 AS (SELECT day, user_occupation_id, hour, count(*) AS c, sum(buy) AS bb FROM b GROUP BY day, user_occupation_id, hour),
m4 AS (SELECT day, user_occupation_id, coalesce(sum(CASE WHEN hour < 12 THEN bb END), 0) AS bsum,
              coalesce(sum(CASE WHEN hour < 12 THEN c END), 0) AS csum FROM h4 GROUP BY day, user_occupation_id),
r4 AS (SELECT h4.day, h4.user_occupation_id, h4.hour,
              CASE WHEN h4.hour < 12 THEN
                     CASE WHEN m4.csum - h4.c = 0 THEN -1.0 ELSE CAST(m4.bsum - h4.bb AS DOUBLE) / (m4.csum - h4.c) END
                   ELSE CASE WHEN m4.csum = 0 THEN -1.0 ELSE CAST(m4.bsum AS DOUBLE) / m4.csum END END AS rate
       FROM h4 JOIN m4 ON h4.day = m4.day AND h4.user_occupation_id = m4.user_occupation_id),
h5 AS (SELECT day, item_id, hour, count(*) AS c, sum(buy) AS bb FROM b GROUP BY day, item_id, hour),
m5 AS (SELECT day, item_id, coalesce(sum(CASE WHEN hour < 12 THEN bb END), 0) AS bsum,
              coalesce(sum(CASE WHEN hour < 12 THEN c END), 0) AS csum FROM h5 GROUP BY day, item_id),
r5 AS (SELECT h5.day, h5.item_id, h5.hour,
              CASE WHEN h5.hour < 12 THEN
                     CASE WHEN m5.csum - h5.c = 0 THEN -1.0 ELSE CAST(m5.bsum - h5.bb AS DOUBLE) / (m5.csum - h5.c) END
                   ELSE CASE WHEN m5.csum = 0 THEN -1.0 ELSE CAST(m5.bsum AS DOUBLE) / m5.csum END END AS rate
       FROM h5 JOIN m5 ON h5.day = m5.day AND h5.item_id = m5.item_id),
h6 AS (SELECT day, user_age_level, hour, count(*) AS c, sum(buy) AS bb FROM b GROUP BY day, user_age_level, hour),
m6 AS (SELECT day, user_age_level, coalesce(sum(CASE WHEN hour < 12 THEN bb END), 0) AS bsum,
              coalesce(sum(CASE WHEN hour < 12 THEN c END), 0) AS csum FROM h6 GROUP BY day, user_age_level),
r6 AS (SELECT h6.day, h6.user_age_level, h6.hour,
              CASE WHEN h6.hour < 12 THEN
                     CASE WHEN m6.csum - h6.c = 0 THEN -1.0 ELSE CAST(m6.bsum - h6.bb AS DOUBLE) / (m6.csum - h6.c) END
                   ELSE CASE WHEN m6.csum = 0 THEN -1.0 ELSE CAST(m6.bsum AS DOUBLE) / m6.csum END END AS rate
       FROM h6 JOIN m6 ON h6.day = m6.day AND h6.user_age_level = m6.user_age_level),
h7 AS (SELECT day, item_collected_level, hour, count(*) AS c, sum(buy) AS bb FROM b GROUP BY day, item_collected_level, hour),
m7 AS (SELECT day, item_collected_level, coalesce(sum(CASE WHEN hour < 12 THEN bb END), 0) AS bsum,
              coalesce(sum(CASE WHEN hour < 12 THEN c END), 0) AS csum FROM h7 GROUP BY day, item_collected_level),
r7 AS (SELECT h7.day, h7.item_collected_level, h7.hour,
              CASE WHEN h7.hour < 12 THEN
                     CASE WHEN m7.csum - h7.c = 0 THEN -1.0 ELSE CAST(m7.bsum - h7.bb AS DOUBLE) / (m7.csum - h7.c) END
                   ELSE CASE WHEN m7.csum = 0 THEN -1.0 ELSE CAST(m7.bsum AS DOUBLE) / m7.csum END END AS rate
       FROM h7 JOIN m7 ON h7.day = m7.day AND h7.item_collected_level = m7.item_collected_level),
h8 AS (SELECT day, item_pv_level, hour, count(*) AS c, sum(buy) AS bb FROM b GROUP BY day, item_pv_level, hour),
m8 AS (SELECT day, item_pv_level, coalesce(sum(CASE WHEN hour < 12 THEN bb END), 0) AS bsum,
              coalesce(sum(CASE WHEN hour < 12 THEN c END), 0) AS csum FROM h8 GROUP BY day, item_pv_level),
r8 AS (SELECT h8.day, h8.item_pv_level, h8.hour,
              CASE WHEN h8.hour < 12 THEN
                     CASE WHEN m8.csum - h8.c = 0 THEN -1.0 ELSE CAST(m8.bsum - h8.bb AS DOUBLE) / (m8.csum - h8.c) END
                   ELSE CASE WHEN m8.csum = 0 THEN -1.0 ELSE CAST(m8.bsum AS DOUBLE) / m8.csum END END AS rate
       FROM h8 JOIN m8 ON h8.day = m8.day AND h8.item_pv_level = m8.item_pv_level),
h9 AS (SELECT day, item_price_level, hour, count(*) AS c, sum(buy) AS bb FROM b GROUP BY day, item_price_level, hour),
m9 AS (SELECT day, item_price_level, coalesce(sum(CASE WHEN hour < 12 THEN bb END), 0) AS bsum,
              coalesce(sum(CASE WHEN hour < 12 THEN c END), 0) AS csum FROM h9 GROUP BY day, item_price_level),
r9 AS (SELECT h9.day, h9.item_price_level, h9.hour,
              CASE WHEN h9.hour < 12 THEN
                     CASE WHEN m9.csum - h9.c = 0 THEN -1.0 ELSE CAST(m9.bsum - h9.bb AS DOUBLE) / (m9.csum - h9.c) END
                   ELSE CASE WHEN m9.csum = 0 THEN -1.0 ELSE CAST(m9.bsum AS DOUBLE) / m9.csum END END AS rate
       FROM h9 JOIN m9 ON h9.day = m9.day AND h9.item_price_level = m9.item_price_level),
h10 AS (SELECT day, item_sales_level, hour, count(*) AS c, sum(buy) AS bb FROM b GROUP BY day, item_sales_level, hour),
m10 AS (SELECT day, item_sales_level, coalesce(sum(CASE WHEN hour < 12 THEN bb END), 0) AS bsum,
              coalesce(sum(CASE WHEN hour < 12 THEN c END), 0) AS csum FROM h10 GROUP BY day, item_sales_level),
r10 AS (SELECT h10.day, h10.item_sales_level, h10.hour,
              CASE WHEN h10.hour < 12 THEN
                     CASE WHEN m10.csum - h10.c = 0 THEN -1.0 ELSE CAST(m10.bsum - h10.bb AS DOUBLE) / (m10.csum - h10.c) END
                   ELSE CASE WHEN m10.csum = 0 THEN -1.0 ELSE CAST(m10.bsum AS DOUBLE) / m10.csum END END AS rate
       FROM h10 JOIN m10 ON h10.day = m10.day AND h10.item_sales_level = m10.item_sales_level)
SELECT b.instance_id,
       coalesce(r0.rate, -1.0) AS be_shop_id_convert,
       coalesce(r1.rate, -1.0) AS be_item_brand_id_convert,
       coalesce(r2.rate, -1.0) AS be_user_star_level_convert,
       coalesce(r3.rate, -1.0) AS be_user_gender_id_convert,
       coalesce(r4.rate, -1.0) AS be_user_occupation_id_convert,
       coalesce(r5.rate, -1.0) AS be_item_id_convert,
       coalesce(r6.rate, -1.0) AS be_user_age_level_convert,
       coalesce(r7.rate, -1.0) AS be_item_collected_level_convert,
       coalesce(r8.rate, -1.0) AS be_item_pv_level_convert,
       coalesce(r9.rate, -1.0) AS be_item_price_level_convert,
       coalesce(r10.rate, -1.0) AS be_item_sales_level_convert
FROM b
LEFT JOIN r0 ON r0.day = b.day AND r0.shop_id = b.shop_id AND r0.hour = b.hour
LEFT JOIN r1 ON r1.day = b.day AND r1.item_brand_id = b.item_brand_id AND r1.hour = b.hour
LEFT JOIN r2 ON r2.day = b.day AND r2.user_star_level = b.user_star_level AND r2.hour = b.hour
LEFT JOIN r3 ON r3.day = b.day AND r3.user_gender_id = b.user_gender_id AND r3.hour = b.hour
LEFT JOIN r4 ON r4.day = b.day AND r4.user_occupation_id = b.user_occupation_id AND r4.hour = b.hour
LEFT JOIN r5 ON r5.day = b.day AND r5.item_id = b.item_id AND r5.hour = b.hour
LEFT JOIN r6 ON r6.day = b.day AND r6.user_age_level = b.user_age_level AND r6.hour = b.hour
LEFT JOIN r7 ON r7.day = b.day AND r7.item_collected_level = b.item_collected_level AND r7.hour = b.hour
LEFT JOIN r8 ON r8.day = b.day AND r8.item_pv_level = b.item_pv_level AND r8.hour = b.hour
LEFT JOIN r9 ON r9.day = b.day AND r9.item_price_level = b.item_price_level AND r9.hour = b.hour
LEFT JOIN r10 ON r10.day = b.day AND r10.item_sales_level = b.item_sales_level AND r10.hour = b.hour

-- User-shop pair buys, clicks and rate on other weekdays, scaled by a divisor.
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
  FROM log),
wd AS (SELECT user_id, shop_id, weekday, sum(buy) AS bb, count(*) AS c FROM b GROUP BY 1, 2, 3),
o AS (SELECT x.user_id, x.shop_id, x.weekday,
             (SELECT sum(y.bb) FROM wd y WHERE y.user_id = x.user_id AND y.shop_id = x.shop_id AND y.weekday <> x.weekday) AS ob,
             (SELECT sum(y.c) FROM wd y WHERE y.user_id = x.user_id AND y.shop_id = x.shop_id AND y.weekday <> x.weekday) AS oc
      FROM wd x)
SELECT b.instance_id,
       CASE WHEN o.oc > 0 THEN o.ob / dv.divisor END AS sliding_2d_user_id_shop_id_buy,
       CASE WHEN o.oc > 0 THEN o.oc / dv.divisor END AS sliding_2d_user_id_shop_id_click,
       CASE WHEN o.oc > 0 THEN CAST(o.ob AS DOUBLE) / o.oc ELSE -1.0 END AS sliding_2d_user_id_shop_id_convert
FROM b
LEFT JOIN o USING (user_id, shop_id, weekday)
LEFT JOIN weekday_divisors dv ON dv.weekday = CASE WHEN b.weekday = 1 THEN 2 ELSE (b.weekday + 6) % 7 END

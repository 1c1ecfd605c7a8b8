-- The leave-hour-out rate with an 11:00 cutoff on day 7.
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
h AS (SELECT day, item_id, hour, count(*) AS c, sum(buy) AS bb, CASE WHEN day = 7 THEN 11 ELSE 12 END AS cutoff FROM b GROUP BY day, item_id, hour),
m AS (SELECT day, item_id, coalesce(sum(CASE WHEN hour < cutoff THEN bb END), 0) AS bsum,
             coalesce(sum(CASE WHEN hour < cutoff THEN c END), 0) AS csum FROM h GROUP BY day, item_id),
r AS (SELECT h.day, h.item_id, h.hour,
             CASE WHEN h.hour < h.cutoff THEN
                    CASE WHEN m.csum - h.c = 0 THEN -1.0 ELSE CAST(m.bsum - h.bb AS DOUBLE) / (m.csum - h.c) END
                  ELSE CASE WHEN m.csum = 0 THEN -1.0 ELSE CAST(m.bsum AS DOUBLE) / m.csum END END AS rate
      FROM h JOIN m USING (day, item_id))
SELECT b.instance_id, coalesce(r.rate, -1.0) AS be_item_id_convert FROM b LEFT JOIN r USING (day, item_id, hour)

-- Each click's item conversion in its half hour of the day, with pseudo-counts on day 7 from 11:00 to 12:00.
WITH log AS (
  SELECT DISTINCT instance_id, item_id, is_trade, (context_timestamp + 28800) // 86400 AS date_number,
         extract(day FROM to_timestamp(context_timestamp + 28800) AT TIME ZONE 'UTC') AS day,
         ((context_timestamp + 28800) % 86400 // 1800)::INTEGER AS half
  FROM ad_clicks),
groups AS (
  SELECT item_id, date_number, half, count(*) FILTER (WHERE is_trade = 1) + any_value(CASE WHEN day = 7 AND half IN (22, 23) THEN 18674 ELSE 0 END) AS buy,
         count(*) + any_value(CASE WHEN day = 7 AND half IN (22, 23) THEN 519888 ELSE 0 END) AS click
  FROM log GROUP BY ALL)
SELECT instance_id, half, buy / click AS be_item_id_convert FROM log JOIN groups USING (item_id, date_number, half)

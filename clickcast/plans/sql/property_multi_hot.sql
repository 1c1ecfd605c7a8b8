-- (click, tracked property its item carries, present = 1); a repeated token counts once.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
tok AS (
  SELECT DISTINCT instance_id, TRY_CAST(unnest(string_split(item_property_list, ';')) AS BIGINT) AS property_id
  FROM log)
SELECT t.instance_id, t.property_id, CAST(1 AS INTEGER) AS present
FROM tok t JOIN (SELECT DISTINCT property_id FROM tracked_properties) p ON p.property_id = t.property_id

-- Share of each gender's and age level's clicks that carry a tracked property.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
segments AS (
  SELECT instance_id, item_property_list, 'gender' AS segment_kind, user_gender_id AS segment_value FROM log
  UNION ALL SELECT instance_id, item_property_list, 'age', user_age_level FROM log),
carried AS (
  SELECT DISTINCT instance_id, segment_kind, segment_value, TRY_CAST(unnest(string_split(item_property_list, ';')) AS BIGINT) AS property_id FROM segments),
sizes AS (SELECT segment_kind, segment_value, count(*) AS size FROM segments GROUP BY ALL)
SELECT segment_kind, segment_value, property_id, count(*) AS clicks, count(*) / any_value(size) AS weight
FROM carried JOIN tracked_properties USING (property_id) JOIN sizes USING (segment_kind, segment_value)
GROUP BY segment_kind, segment_value, property_id

-- Gender weight of the click's first property, -1 without a match.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
w AS (SELECT DISTINCT segment_value, property_id, weight FROM segment_weights WHERE segment_kind = 'gender')
SELECT l.instance_id, coalesce(w.weight, -1.0) AS weight
FROM log l LEFT JOIN w
  ON w.segment_value = l.user_gender_id
 AND w.property_id = TRY_CAST(string_split(l.item_property_list, ';')[1] AS BIGINT)

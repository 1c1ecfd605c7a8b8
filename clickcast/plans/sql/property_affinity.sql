-- Gender- and age-segment weights of each tracked property a click's item carries.
WITH log AS (SELECT DISTINCT * FROM ad_clicks),
tok AS (
  SELECT DISTINCT instance_id, user_gender_id, user_age_level,
         TRY_CAST(unnest(string_split(item_property_list, ';')) AS BIGINT) AS property_id
  FROM log),
w AS (SELECT DISTINCT * FROM segment_weights)
SELECT t.instance_id, t.property_id, g.weight AS gender_weight, a.weight AS age_weight
FROM tok t
JOIN (SELECT DISTINCT property_id FROM tracked_properties) p ON p.property_id = t.property_id
LEFT JOIN w g ON g.segment_kind = 'gender' AND g.segment_value = t.user_gender_id AND g.property_id = t.property_id
LEFT JOIN w a ON a.segment_kind = 'age' AND a.segment_value = t.user_age_level AND a.property_id = t.property_id

-- Per click, the predicted categories and properties and how they fit the clicked item.
WITH clicks AS (SELECT DISTINCT * FROM ({union_logs})),
entries AS (
  SELECT instance_id, item_category_list, item_property_list, unnest(string_split(predict_category_property, ';')) AS entry,
         generate_subscripts(string_split(predict_category_property, ';'), 1) AS position
  FROM clicks),
named AS (
  SELECT *, split_part(entry, ':', 1) AS category, substr(entry, strpos(entry, ':') + 1) AS properties FROM entries WHERE contains(entry, ':')),
categories AS (
  SELECT instance_id, count(DISTINCT category) AS predicted_categories,
         min(position) FILTER (WHERE list_contains(string_split(item_category_list, ';')[2:], category)) AS match_position
  FROM named WHERE category NOT IN ('', '-1') GROUP BY instance_id),
properties AS (
  SELECT instance_id, count(DISTINCT property) AS predicted_properties,
         count(DISTINCT property) FILTER (WHERE list_contains(string_split(item_property_list, ';'), property)) AS matched_properties
  FROM (SELECT instance_id, item_property_list, unnest(string_split(properties, ',')) AS property FROM named)
  WHERE property NOT IN ('', '-1') GROUP BY instance_id)
SELECT instance_id, coalesce(predicted_categories, 0) AS predicted_categories, coalesce(predicted_properties, 0) AS predicted_properties,
       match_position::INTEGER AS match_position, coalesce(matched_properties, 0) AS matched_properties
FROM clicks LEFT JOIN categories USING (instance_id) LEFT JOIN properties USING (instance_id)

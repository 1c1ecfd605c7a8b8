-- First and second category below the root of the ';'-joined path.
WITH log AS (SELECT DISTINCT * FROM ad_clicks)
SELECT instance_id,
       TRY_CAST(string_split(item_category_list, ';')[2] AS BIGINT) AS first_category,
       TRY_CAST(string_split(item_category_list, ';')[3] AS BIGINT) AS second_category
FROM log

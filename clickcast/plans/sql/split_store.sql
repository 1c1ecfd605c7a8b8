-- Five folds of the labelled clicks: fold k validates the clicks whose id is k modulo 5.
WITH log AS (SELECT DISTINCT instance_id, is_trade FROM ad_clicks WHERE is_trade IS NOT NULL),
folds AS (SELECT 0 AS fold UNION ALL SELECT 1 UNION ALL SELECT 2 UNION ALL SELECT 3 UNION ALL SELECT 4)
SELECT instance_id, CAST(fold AS INTEGER) AS fold,
       CASE WHEN ((instance_id % 5) + 5) % 5 = fold THEN 'validation' ELSE 'train' END AS role, is_trade
FROM log JOIN folds ON TRUE

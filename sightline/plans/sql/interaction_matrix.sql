WITH e AS (
    SELECT user_id, poi_id, 4.0::DOUBLE AS rating FROM favorite_events
    UNION ALL
    SELECT user_id, poi_id, rating::DOUBLE FROM poi_comments WHERE rating > 0)
SELECT user_id, poi_id, max(rating) AS rating FROM e
WHERE user_id > 0 AND poi_id > 0 GROUP BY user_id, poi_id

SELECT user_id, poi_id, event_id, created_at, poi_name FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, poi_id ORDER BY created_at, event_id) AS rn
    FROM favorite_events)
WHERE rn = 1

WITH u AS (SELECT * FROM app_users ORDER BY created_at DESC, user_id DESC LIMIT 200),
f AS (SELECT user_id, count(DISTINCT poi_id) AS n FROM favorite_events GROUP BY user_id),
c AS (SELECT user_id, count(DISTINCT comment_id) AS n FROM poi_comments GROUP BY user_id)
SELECT u.user_id, u.username, u.role, u.city_name, u.created_at,
       coalesce(f.n, 0) AS favorite_count, coalesce(c.n, 0) AS comment_count
FROM u LEFT JOIN f USING (user_id) LEFT JOIN c USING (user_id)

SELECT 'poi_tag_relation.poi_id' AS relation, 'poi_base.poi_id' AS target, count(*) AS row_count, count(*) - count(poi_id) AS null_rows,
       count(*) FILTER (r.poi_id IS NOT NULL AND r.poi_id NOT IN (SELECT poi_id FROM poi_base WHERE poi_id IS NOT NULL)) AS dangling_rows,
       count(DISTINCT poi_id) FILTER (r.poi_id IS NOT NULL AND r.poi_id NOT IN (SELECT poi_id FROM poi_base WHERE poi_id IS NOT NULL)) AS dangling_keys
FROM poi_tag_relation r
UNION ALL
SELECT 'poi_comment_daily.poi_id' AS relation, 'poi_base.poi_id' AS target, count(*) AS row_count, count(*) - count(poi_id) AS null_rows,
       count(*) FILTER (r.poi_id IS NOT NULL AND r.poi_id NOT IN (SELECT poi_id FROM poi_base WHERE poi_id IS NOT NULL)) AS dangling_rows,
       count(DISTINCT poi_id) FILTER (r.poi_id IS NOT NULL AND r.poi_id NOT IN (SELECT poi_id FROM poi_base WHERE poi_id IS NOT NULL)) AS dangling_keys
FROM poi_comment_daily r
UNION ALL
SELECT 'flow_daily.poi_id' AS relation, 'poi_base.poi_id' AS target, count(*) AS row_count, count(*) - count(poi_id) AS null_rows,
       count(*) FILTER (r.poi_id IS NOT NULL AND r.poi_id NOT IN (SELECT poi_id FROM poi_base WHERE poi_id IS NOT NULL)) AS dangling_rows,
       count(DISTINCT poi_id) FILTER (r.poi_id IS NOT NULL AND r.poi_id NOT IN (SELECT poi_id FROM poi_base WHERE poi_id IS NOT NULL)) AS dangling_keys
FROM flow_daily r
UNION ALL
SELECT 'favorite_events.poi_id' AS relation, 'poi_base.poi_id' AS target, count(*) AS row_count, count(*) - count(poi_id) AS null_rows,
       count(*) FILTER (r.poi_id IS NOT NULL AND r.poi_id NOT IN (SELECT poi_id FROM poi_base WHERE poi_id IS NOT NULL)) AS dangling_rows,
       count(DISTINCT poi_id) FILTER (r.poi_id IS NOT NULL AND r.poi_id NOT IN (SELECT poi_id FROM poi_base WHERE poi_id IS NOT NULL)) AS dangling_keys
FROM favorite_events r
UNION ALL
SELECT 'poi_comments.poi_id' AS relation, 'poi_base.poi_id' AS target, count(*) AS row_count, count(*) - count(poi_id) AS null_rows,
       count(*) FILTER (r.poi_id IS NOT NULL AND r.poi_id NOT IN (SELECT poi_id FROM poi_base WHERE poi_id IS NOT NULL)) AS dangling_rows,
       count(DISTINCT poi_id) FILTER (r.poi_id IS NOT NULL AND r.poi_id NOT IN (SELECT poi_id FROM poi_base WHERE poi_id IS NOT NULL)) AS dangling_keys
FROM poi_comments r
UNION ALL
SELECT 'poi_base.city_id' AS relation, 'city_dim.city_id' AS target, count(*) AS row_count, count(*) - count(city_id) AS null_rows,
       count(*) FILTER (r.city_id IS NOT NULL AND r.city_id NOT IN (SELECT city_id FROM city_dim WHERE city_id IS NOT NULL)) AS dangling_rows,
       count(DISTINCT city_id) FILTER (r.city_id IS NOT NULL AND r.city_id NOT IN (SELECT city_id FROM city_dim WHERE city_id IS NOT NULL)) AS dangling_keys
FROM poi_base r
UNION ALL
SELECT 'favorite_events.user_id' AS relation, 'app_users.user_id' AS target, count(*) AS row_count, count(*) - count(user_id) AS null_rows,
       count(*) FILTER (r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)) AS dangling_rows,
       count(DISTINCT user_id) FILTER (r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)) AS dangling_keys
FROM favorite_events r
UNION ALL
SELECT 'poi_comments.user_id' AS relation, 'app_users.user_id' AS target, count(*) AS row_count, count(*) - count(user_id) AS null_rows,
       count(*) FILTER (r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)) AS dangling_rows,
       count(DISTINCT user_id) FILTER (r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)) AS dangling_keys
FROM poi_comments r
UNION ALL
SELECT 'travel_plans.user_id' AS relation, 'app_users.user_id' AS target, count(*) AS row_count, count(*) - count(user_id) AS null_rows,
       count(*) FILTER (r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)) AS dangling_rows,
       count(DISTINCT user_id) FILTER (r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)) AS dangling_keys
FROM travel_plans r
UNION ALL
SELECT 'plan_items.plan_id' AS relation, 'travel_plans.plan_id' AS target, count(*) AS row_count, count(*) - count(plan_id) AS null_rows,
       count(*) FILTER (r.plan_id IS NOT NULL AND r.plan_id NOT IN (SELECT plan_id FROM travel_plans WHERE plan_id IS NOT NULL)) AS dangling_rows,
       count(DISTINCT plan_id) FILTER (r.plan_id IS NOT NULL AND r.plan_id NOT IN (SELECT plan_id FROM travel_plans WHERE plan_id IS NOT NULL)) AS dangling_keys
FROM plan_items r
UNION ALL
SELECT 'plan_requests.plan_id' AS relation, 'travel_plans.plan_id' AS target, count(*) AS row_count, count(*) - count(plan_id) AS null_rows,
       count(*) FILTER (r.plan_id IS NOT NULL AND r.plan_id NOT IN (SELECT plan_id FROM travel_plans WHERE plan_id IS NOT NULL)) AS dangling_rows,
       count(DISTINCT plan_id) FILTER (r.plan_id IS NOT NULL AND r.plan_id NOT IN (SELECT plan_id FROM travel_plans WHERE plan_id IS NOT NULL)) AS dangling_keys
FROM plan_requests r
UNION ALL
SELECT 'poi_comments.parent_id' AS relation, 'poi_comments.comment_id' AS target, count(*) AS row_count, count(*) - count(parent_id) AS null_rows,
       count(*) FILTER (r.parent_id IS NOT NULL AND r.parent_id NOT IN (SELECT comment_id FROM poi_comments WHERE comment_id IS NOT NULL)) AS dangling_rows,
       count(DISTINCT parent_id) FILTER (r.parent_id IS NOT NULL AND r.parent_id NOT IN (SELECT comment_id FROM poi_comments WHERE comment_id IS NOT NULL)) AS dangling_keys
FROM poi_comments r

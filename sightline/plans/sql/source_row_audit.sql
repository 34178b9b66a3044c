SELECT 'city_dim' AS table_name, count(*) AS row_count FROM city_dim
UNION ALL SELECT 'destination_guides', count(*) FROM destination_guides
UNION ALL SELECT 'poi_base', count(*) FROM poi_base
UNION ALL SELECT 'poi_tag_relation', count(*) FROM poi_tag_relation
UNION ALL SELECT 'poi_comment_daily', count(*) FROM poi_comment_daily
UNION ALL SELECT 'flow_daily', count(*) FROM flow_daily
UNION ALL SELECT 'app_users', count(*) FROM app_users
UNION ALL SELECT 'favorite_events', count(*) FROM favorite_events
UNION ALL SELECT 'poi_comments', count(*) FROM poi_comments
UNION ALL SELECT 'travel_plans', count(*) FROM travel_plans
UNION ALL SELECT 'plan_items', count(*) FROM plan_items

SELECT 'operator' AS role_group, count(*) FILTER (WHERE role = 'operator') AS user_count FROM app_users
UNION ALL
SELECT 'other', count(*) FILTER (WHERE role IS DISTINCT FROM 'operator') FROM app_users

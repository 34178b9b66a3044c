SELECT city_name, count(*) AS user_count FROM app_users WHERE role = 'tourist'
GROUP BY city_name ORDER BY user_count DESC, city_name NULLS LAST LIMIT 15

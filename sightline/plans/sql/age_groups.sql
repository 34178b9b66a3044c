SELECT CASE WHEN age < 23 THEN '18-22岁' WHEN age < 31 THEN '23-30岁' WHEN age < 41 THEN '31-40岁'
            ELSE '41岁以上' END AS age_group, count(*) AS user_count
FROM app_users WHERE role = 'tourist' GROUP BY 1

WITH i AS (SELECT plan_id, count(*) AS n FROM plan_items GROUP BY plan_id)
SELECT p.plan_id, p.user_id,
       CASE WHEN p.title IS NULL OR p.title = ''
            THEN coalesce(nullif(trim(p.destination), ''), '我的旅行') || '计划' ELSE p.title END AS title,
       p.destination,
       CASE WHEN p.start_date IS NULL OR p.end_date IS NULL THEN 1
            ELSE greatest(date_diff('day', p.start_date, p.end_date) + 1, 1) END::INTEGER AS days,
       coalesce(i.n, 0) AS item_count
FROM travel_plans p LEFT JOIN i USING (plan_id)

-- needs: unique_comments
SELECT user_id, count(*) AS visit_count,
       least(100, 35 + 3 * (count(*) - 1))::DOUBLE AS active_score,
       CASE WHEN least(100, 35 + 3 * (count(*) - 1)) >= 70 THEN '高活跃互动型' ELSE '评论互动型' END AS segment_name
FROM unique_comments GROUP BY user_id

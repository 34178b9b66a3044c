-- needs: unique_comments
SELECT CAST(created_at AS DATE) AS day, rating, count(*) AS comment_count,
       count(DISTINCT user_id) AS user_count
FROM unique_comments GROUP BY 1, 2

-- needs: unique_comments
SELECT row_number() OVER (ORDER BY c.created_at DESC, c.comment_id DESC) AS pos, c.comment_id,
       c.user_id, u.nickname, c.poi_id, c.poi_name, c.rating, c.content, c.created_at
FROM unique_comments c LEFT JOIN app_users u ON u.user_id = c.user_id
ORDER BY pos LIMIT 120

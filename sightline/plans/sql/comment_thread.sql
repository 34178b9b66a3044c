-- needs: unique_comments
WITH t AS (
    SELECT *, row_number() OVER (PARTITION BY poi_id
              ORDER BY coalesce(parent_id, comment_id) DESC, parent_id IS NOT NULL,
                       created_at, comment_id) AS pos
    FROM unique_comments)
SELECT t.poi_id, t.pos, t.comment_id, t.user_id, u.nickname, t.rating, t.content, t.created_at,
       t.parent_id
FROM t LEFT JOIN app_users u ON u.user_id = t.user_id
WHERE t.pos <= 80

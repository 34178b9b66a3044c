-- needs: unique_comments
SELECT * FROM (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, comment_id DESC) AS pos,
           comment_id, poi_id, poi_name, rating, content, created_at
    FROM unique_comments)
WHERE pos <= 50

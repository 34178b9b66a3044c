SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY comment_id) AS rn FROM poi_comments)
WHERE rn = 1

SELECT count(*) AS comment_count, count(DISTINCT user_id) AS comment_user_count,
       round(avg(rating)::DECIMAL(38, 10), 1)::DOUBLE AS avg_rating
FROM poi_comments

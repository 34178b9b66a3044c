SELECT city_name, count(*) AS comment_count,
       round(avg(rating)::DECIMAL(38, 10), 1)::DOUBLE AS avg_rating
FROM poi_comments GROUP BY city_name
ORDER BY comment_count DESC, city_name NULLS LAST LIMIT 12

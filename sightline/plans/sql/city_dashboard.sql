-- needs: wide_places
SELECT province, city_name, count(DISTINCT poi_id) AS poi_count,
       round(avg(price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_price,
       round(avg(comment_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score,
       round(avg(heat_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_heat,
       sum(is_free)::BIGINT AS free_count,
       round(avg(is_free)::DECIMAL(38, 10), 4)::DOUBLE AS free_ratio,
       sum(comment_count)::BIGINT AS total_comments
FROM wide_places GROUP BY province, city_name

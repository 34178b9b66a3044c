-- needs: wide_places
SELECT count(*) AS poi_count, round(avg(comment_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score,
       round(avg(heat_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_heat,
       round(avg(price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_price,
       round(avg(CASE WHEN is_free = 1 THEN 1.0 ELSE 0.0 END)::DECIMAL(38, 10), 4)::DOUBLE AS free_ratio,
       count(DISTINCT city_name) AS city_count
FROM wide_places

-- needs: wide_places
SELECT city_name, region_name, count(*) AS poi_count,
       round(avg(price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_price,
       round(avg(comment_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score,
       round(avg(heat_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_heat,
       sum(comment_count)::BIGINT AS comment_total
FROM wide_places GROUP BY city_name, region_name

-- needs: wide_places
SELECT province, city_name, count(*) AS poi_count,
       round(avg(price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_price,
       round(avg(comment_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score,
       round(avg(heat_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_heat,
       sum(is_free)::BIGINT AS free_poi_count,
       round((sum(is_free) / count(*))::DECIMAL(38, 10), 4)::DOUBLE AS free_ratio,
       count(*) FILTER (WHERE comment_score >= 4.5) AS high_score_poi_count,
       count(*) FILTER (WHERE sight_level = '5A') AS five_a_poi_count,
       sum(comment_count)::BIGINT AS comment_total
FROM wide_places GROUP BY province, city_name

-- needs: city_summary, official_names
WITH f AS (
    SELECT o.official_province AS province, o.official AS city_name, s.*
    EXCLUDE (province, city_name)
    FROM city_summary s JOIN official_names o ON o.name = trim(s.city_name)),
g AS (
    SELECT province, city_name, sum(poi_count) AS n, sum(comment_total) AS comment_total,
           sum(free_poi_count) AS free_poi_count, sum(high_score_poi_count) AS hs,
           sum(five_a_poi_count) AS fa,
           sum(coalesce(avg_price, 0) * poi_count) AS wp, sum(coalesce(avg_score, 0) * poi_count) AS ws,
           sum(coalesce(avg_heat, 0) * poi_count) AS wh
    FROM f GROUP BY province, city_name)
SELECT province, city_name, n::BIGINT AS poi_count,
       round((wp / greatest(n, 1))::DECIMAL(38, 10), 2)::DOUBLE AS avg_price,
       round((ws / greatest(n, 1))::DECIMAL(38, 10), 2)::DOUBLE AS avg_score,
       round((wh / greatest(n, 1))::DECIMAL(38, 10), 2)::DOUBLE AS avg_heat,
       free_poi_count::BIGINT AS free_poi_count,
       round((free_poi_count / greatest(n, 1))::DECIMAL(38, 10), 4)::DOUBLE AS free_ratio,
       hs::BIGINT AS high_score_poi_count,
       round((hs / greatest(n, 1))::DECIMAL(38, 10), 4)::DOUBLE AS high_score_ratio,
       fa::BIGINT AS five_a_poi_count, coalesce(comment_total, 0)::BIGINT AS comment_total
FROM g

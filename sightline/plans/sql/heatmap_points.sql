-- needs: city_rollup
SELECT c.city_name AS name, r.province, c.longitude AS lng, c.latitude AS lat, r.poi_count AS value,
       r.avg_heat AS heat, r.avg_score AS score, r.comment_total
FROM city_rollup r JOIN city_dim c ON c.city_name = r.city_name
WHERE c.parent_city IS NULL AND c.longitude IS NOT NULL AND c.latitude IS NOT NULL

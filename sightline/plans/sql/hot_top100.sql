-- needs: wide_places
SELECT row_number() OVER (ORDER BY heat_score DESC NULLS LAST, comment_count DESC NULLS LAST, poi_id) AS hot_rank,
       poi_id, poi_name, city_name, province, region_name, price, comment_score, comment_count, heat_score
FROM wide_places
ORDER BY hot_rank LIMIT 100

-- needs: place_tags
SELECT city_name, tag_name, count(*) AS poi_count FROM place_tags GROUP BY city_name, tag_name

-- needs: place_tags
SELECT tag_name, count(*) AS poi_count FROM place_tags GROUP BY tag_name
ORDER BY poi_count DESC, tag_name LIMIT 100

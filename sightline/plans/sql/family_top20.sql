-- needs: wide_places
SELECT row_number() OVER (ORDER BY heat_score DESC NULLS LAST, comment_count DESC NULLS LAST, comment_score DESC NULLS LAST, poi_id) AS rank_no,
       poi_id, poi_name, city_name, region_name, price, comment_score, comment_count, heat_score, sight_level, tag_list AS tag_text, short_feature, latitude, longitude
FROM wide_places WHERE is_kid = 1
ORDER BY rank_no LIMIT 20

-- needs: wide_places
SELECT row_number() OVER (ORDER BY heat_score DESC NULLS LAST, comment_count DESC NULLS LAST,
                                   poi_name NULLS LAST, poi_id) AS listing_rank,
       poi_id, poi_name, province, city_name, district_name, region_name, price, price_level,
       comment_score, comment_count, score_level, heat_score, heat_level, is_free, distance_km,
       distance_level, sight_level, tag_list AS tag_text, is_kid, is_night_tour, short_feature,
       latitude, longitude
FROM wide_places

-- needs: wide_places
SELECT row_number() OVER (ORDER BY heat_score DESC NULLS LAST, comment_count DESC NULLS LAST,
                                   comment_score DESC NULLS LAST, poi_id) AS rank_no,
       poi_id, poi_name, city_name, region_name, heat_score, comment_score, comment_count, price
FROM wide_places
ORDER BY rank_no LIMIT 10

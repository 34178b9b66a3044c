-- needs: wide_places
SELECT * FROM (
    SELECT city_name, row_number() OVER (PARTITION BY city_name ORDER BY heat_score DESC NULLS LAST,
               comment_count DESC NULLS LAST, comment_score DESC NULLS LAST, poi_id) AS rank_no,
           poi_id, poi_name, region_name, heat_score, comment_score, comment_count, price
    FROM wide_places)
WHERE rank_no <= 10

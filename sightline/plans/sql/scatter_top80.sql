-- needs: wide_places
SELECT row_number() OVER (ORDER BY comment_count DESC NULLS LAST, poi_id) AS point_no, poi_id, poi_name,
       greatest(0, coalesce(price, 0)) AS price_value, greatest(0, coalesce(comment_score, 0)) AS score_value,
       greatest(1, coalesce(heat_score, 0)) AS heat_value, comment_count
FROM wide_places ORDER BY point_no LIMIT 80

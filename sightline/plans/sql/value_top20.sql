-- needs: wide_places
WITH s AS (
    SELECT *, comment_score * 0.45 + heat_score * 0.35
              + least(coalesce(comment_count / 10000.0, 1), 1) * 2
              - least(coalesce(price / 500.0, 1), 1) * 2 AS ranking_score
    FROM wide_places)
SELECT row_number() OVER (ORDER BY ranking_score DESC NULLS LAST, heat_score DESC NULLS LAST,
           comment_count DESC NULLS LAST, comment_score DESC NULLS LAST, poi_id) AS rank_no,
       poi_id, poi_name, city_name, region_name, price, comment_score, comment_count, heat_score, sight_level, tag_list AS tag_text, short_feature, latitude, longitude,
       round(ranking_score::DECIMAL(38, 10), 6)::DOUBLE AS ranking_score
FROM s ORDER BY rank_no LIMIT 20

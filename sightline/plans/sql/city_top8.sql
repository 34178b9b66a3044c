-- needs: ranked_places
SELECT province, city_name, city_rank, poi_id, poi_name, region_name, price, comment_score,
       heat_score, round(rank_score::DECIMAL(38, 10), 4)::DOUBLE AS rank_score
FROM (SELECT *, row_number() OVER (PARTITION BY city_name
        ORDER BY rank_score DESC NULLS LAST, heat_score DESC NULLS LAST, poi_id) AS city_rank
      FROM ranked_places)
WHERE city_rank <= 8

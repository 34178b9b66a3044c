-- needs: ranked_places
SELECT province, province_rank, city_name, poi_id, poi_name, region_name, price, comment_score,
       heat_score, round(rank_score::DECIMAL(38, 10), 4)::DOUBLE AS rank_score
FROM (SELECT *, row_number() OVER (PARTITION BY province
        ORDER BY rank_score DESC NULLS LAST, heat_score DESC NULLS LAST, poi_id) AS province_rank
      FROM ranked_places)
WHERE province_rank <= 8

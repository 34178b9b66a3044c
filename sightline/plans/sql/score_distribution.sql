-- needs: wide_places
SELECT score_level, count(*) AS poi_count FROM wide_places GROUP BY score_level

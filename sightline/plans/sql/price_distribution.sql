-- needs: wide_places
SELECT price_level, count(*) AS poi_count FROM wide_places GROUP BY price_level

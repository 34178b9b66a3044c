-- needs: wide_places
WITH r AS (
    SELECT province, city_name, poi_name,
           row_number() OVER (PARTITION BY province, city_name ORDER BY heat_score DESC NULLS LAST, poi_id) AS rn
    FROM wide_places WHERE province IS NOT NULL AND city_name IS NOT NULL AND trim(city_name) <> '')
SELECT province, city_name, list(poi_name ORDER BY rn) AS places FROM r WHERE rn <= 50
GROUP BY province, city_name

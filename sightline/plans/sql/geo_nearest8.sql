-- needs: wide_places
WITH p AS (
    SELECT poi_id, city_name, latitude AS lat, longitude AS lon FROM wide_places
    WHERE city_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND latitude <> 0 AND longitude <> 0),
d AS (
    SELECT a.poi_id AS source_poi_id, b.poi_id AS target_poi_id,
           2 * 6371.0 * asin(least(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)), 1)) AS distance_km
    FROM p a JOIN p b ON a.city_name = b.city_name AND a.poi_id <> b.poi_id)
SELECT source_poi_id, nn_rank::INTEGER AS nn_rank, target_poi_id, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY source_poi_id ORDER BY round(distance_km, 9), target_poi_id) AS nn_rank
    FROM d)
WHERE nn_rank <= 8

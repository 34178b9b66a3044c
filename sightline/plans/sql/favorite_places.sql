-- needs: wide_places
WITH n AS (
    SELECT * FROM (
        SELECT trim(poi_name) AS n_name, trim(city_name) AS n_city, poi_id, poi_name, city_name,
               province, region_name, heat_score, comment_score,
               row_number() OVER (PARTITION BY trim(poi_name), trim(city_name) ORDER BY poi_id) AS rn
        FROM wide_places WHERE poi_name IS NOT NULL AND city_name IS NOT NULL)
    WHERE rn = 1)
SELECT f.event_id, f.user_id, f.created_at,
       coalesce(i.poi_id, n.poi_id, f.poi_id) AS poi_id,
       coalesce(i.poi_name, n.poi_name, f.poi_name) AS poi_name,
       coalesce(i.city_name, n.city_name, f.city_name) AS city_name,
       coalesce(i.province, n.province, f.province) AS province,
       coalesce(i.region_name, n.region_name, f.region_name) AS region_name,
       coalesce(i.heat_score, n.heat_score) AS heat_score,
       coalesce(i.comment_score, n.comment_score) AS comment_score,
       CASE WHEN i.poi_id IS NOT NULL THEN 'id' WHEN n.poi_id IS NOT NULL THEN 'name_city' END AS matched_by
FROM favorite_events f
LEFT JOIN wide_places i ON i.poi_id = f.poi_id
LEFT JOIN n ON i.poi_id IS NULL AND n.n_name = trim(f.poi_name) AND n.n_city = trim(f.city_name)

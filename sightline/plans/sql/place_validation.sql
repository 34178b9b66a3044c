WITH r AS (SELECT poi_id, count(*) AS n FROM poi_base GROUP BY poi_id),
k AS (SELECT DISTINCT city_name FROM city_dim),
t AS (
    SELECT b.poi_id, b.region_id, b.updated_at,
           list_sort(list_filter([
               CASE WHEN trim(b.price) IS NULL OR trim(b.price) = ''
                         OR try_cast(trim(b.price) AS DOUBLE) IS NULL
                         OR try_cast(trim(b.price) AS DOUBLE) < 0 THEN 'bad_price' END,
               CASE WHEN b.latitude IS NULL OR b.longitude IS NULL OR b.latitude = 0
                         OR b.longitude = 0 THEN 'no_coordinates' END,
               CASE WHEN k.city_name IS NULL THEN 'unknown_city' END,
               CASE WHEN r.n > 1 THEN 'repeated_id' END], lambda x: x IS NOT NULL)) AS reasons
    FROM poi_base b JOIN r USING (poi_id) LEFT JOIN k ON k.city_name = trim(b.city_name))
SELECT * FROM t WHERE len(reasons) > 0

-- needs: wide_places
WITH listed AS (
    SELECT 'province' AS kind, '' AS scope, province AS name, heat_score FROM wide_places
    UNION ALL SELECT 'city', '', city_name, heat_score FROM wide_places
    UNION ALL SELECT 'city', province, city_name, heat_score FROM wide_places WHERE province <> ''
    UNION ALL SELECT 'place', '', poi_name, heat_score FROM wide_places
    UNION ALL SELECT 'place', city_name, poi_name, heat_score FROM wide_places WHERE city_name <> ''),
names AS (
    SELECT kind, scope, name, max(coalesce(heat_score, 0)) AS weight FROM listed WHERE name <> '' GROUP BY ALL),
typed AS (
    SELECT *, unnest(list_transform(range(1, length(lower(name)) + 1), lambda k: left(lower(name), k))) AS typed
    FROM names)
SELECT kind, scope, typed, pos::INTEGER AS pos, name, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, scope, typed
                                 ORDER BY (lower(name) = typed) DESC, weight DESC, name) AS pos
    FROM typed)
WHERE pos <= 12

-- needs: wide_places, place_tags
WITH t AS (SELECT tag_name, count(*) AS n FROM place_tags GROUP BY tag_name)
SELECT (SELECT list_sort(list(DISTINCT province)) FROM wide_places WHERE province <> '') AS provinces,
       (SELECT list_sort(list(DISTINCT city_name)) FROM wide_places WHERE city_name <> '') AS cities,
       (SELECT list_sort(list(DISTINCT price_level)) FROM wide_places WHERE price_level <> '') AS price_levels,
       (SELECT list_sort(list(DISTINCT score_level)) FROM wide_places WHERE score_level <> '') AS score_levels,
       (SELECT list_sort(list(DISTINCT distance_level)) FROM wide_places WHERE distance_level <> '') AS distance_levels,
       (SELECT list(tag_name ORDER BY n DESC, tag_name) FROM t) AS tags

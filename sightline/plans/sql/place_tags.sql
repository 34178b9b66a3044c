-- needs: wide_places
-- One row per (place, tag) of the wide table.
SELECT poi_id, province, city_name, unnest(string_split(tag_list, '|')) AS tag_name
FROM wide_places WHERE tag_list <> ''

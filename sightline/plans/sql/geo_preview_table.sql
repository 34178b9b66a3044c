-- needs: wide_places
SELECT poi_id, poi_name, province, city_name, region_name, latitude, longitude,
       CASE WHEN tag_list = '' THEN '' ELSE array_to_string(string_split(tag_list, '|')[1:3], ' | ') END AS tag_text,
       poi_name || ' 空间预览' AS preview_title
FROM wide_places
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0

-- needs: wide_places
SELECT row_number() OVER (ORDER BY heat_score DESC NULLS LAST, comment_count DESC NULLS LAST,
                                   poi_name NULLS LAST, poi_id) AS pos, poi_id
FROM wide_places
WHERE coalesce(price, 0) > 0 AND coalesce(price, 0) <= 100
  AND list_contains(string_split(tag_list, '|'), '夜游')

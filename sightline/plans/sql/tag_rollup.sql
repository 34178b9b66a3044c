-- needs: city_tag_summary, official_names
SELECT o.official_province AS province, o.official AS city_name, t.tag_name,
       sum(t.poi_count)::BIGINT AS poi_count
FROM city_tag_summary t JOIN official_names o ON o.name = trim(t.city_name)
GROUP BY 1, 2, 3

-- needs: place_tags
WITH c AS (
    SELECT province, tag_name, count(*) AS n,
           row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, tag_name) AS r
    FROM place_tags WHERE province IS NOT NULL GROUP BY province, tag_name)
SELECT province, max(tag_name) FILTER (WHERE r = 1) AS primary_tag,
       max(n) FILTER (WHERE r = 1) AS primary_count,
       max(tag_name) FILTER (WHERE r = 2) AS secondary_tag,
       max(n) FILTER (WHERE r = 2) AS secondary_count
FROM c GROUP BY province

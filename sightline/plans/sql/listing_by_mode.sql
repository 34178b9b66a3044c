-- needs: wide_places
WITH b AS (
    SELECT *, coalesce(comment_score, 0) AS s, coalesce(heat_score, 0) AS h,
           coalesce(comment_count, 0)::DOUBLE AS c, coalesce(price, 0) AS p,
           round(coalesce(heat_score, 0) * 0.45 + coalesce(comment_score, 0) * 8
                 + least(coalesce(comment_count, 0)::DOUBLE, 50000) / 5000
                 + CASE WHEN coalesce(price, 0) <= 0 THEN 3 ELSE greatest(0, 2 - coalesce(price, 0) / 180) END, 4) AS comp
    FROM wide_places)
SELECT 'balanced' AS mode, row_number() OVER (ORDER BY comp DESC, poi_id) AS mode_rank, poi_id, poi_name FROM b
UNION ALL SELECT 'rating', row_number() OVER (ORDER BY s DESC, h DESC, c DESC, poi_id), poi_id, poi_name FROM b
UNION ALL SELECT 'hot', row_number() OVER (ORDER BY h DESC, c DESC, s DESC, poi_id), poi_id, poi_name FROM b
UNION ALL SELECT 'review', row_number() OVER (ORDER BY c DESC, s DESC, h DESC, poi_id), poi_id, poi_name FROM b
UNION ALL SELECT 'budget', row_number() OVER (ORDER BY p, s DESC, h DESC, poi_id), poi_id, poi_name FROM b

-- needs: city_rollup, province_rollup
WITH p AS (
    SELECT 'province' AS level, province AS name, poi_count, free_ratio, avg_heat, avg_score,
           high_score_ratio, comment_total,
           greatest(max(coalesce(poi_count, 0)) OVER (), 1) AS mp, greatest(max(coalesce(avg_heat, 0)) OVER (), 1) AS mh,
           greatest(max(coalesce(avg_score, 0)) OVER (), 1) AS ms, greatest(max(coalesce(comment_total, 0)) OVER (), 1) AS mc
    FROM province_rollup
    UNION ALL
    SELECT 'city', city_name, poi_count, free_ratio, avg_heat, avg_score, high_score_ratio, comment_total,
           greatest(max(coalesce(poi_count, 0)) OVER (), 1), greatest(max(coalesce(avg_heat, 0)) OVER (), 1),
           greatest(max(coalesce(avg_score, 0)) OVER (), 1), greatest(max(coalesce(comment_total, 0)) OVER (), 1)
    FROM city_rollup),
l AS (
    SELECT level, name, '景点规模' AS metric, least(100, coalesce(poi_count, 0) / mp * 100) AS value FROM p
    UNION ALL SELECT level, name, '免费占比', coalesce(free_ratio, 0) * 100 FROM p
    UNION ALL SELECT level, name, '平均热度', least(100, coalesce(avg_heat, 0) / mh * 100) FROM p
    UNION ALL SELECT level, name, '平均评分', least(100, coalesce(avg_score, 0) / ms * 100) FROM p
    UNION ALL SELECT level, name, '高评占比', coalesce(high_score_ratio, 0) * 100 FROM p
    UNION ALL SELECT level, name, '评论规模', least(100, coalesce(comment_total, 0) / mc * 100) FROM p)
SELECT level, name, metric, round(value::DOUBLE, 2) AS value FROM l

-- needs: wide_places, city_rollup
SELECT count(*) AS poi_count, coalesce(sum(comment_count), 0)::BIGINT AS comment_total,
       count(*) FILTER (WHERE is_free = 1) AS free_count,
       count(*) FILTER (WHERE sight_level = '5A') AS five_a_count, max(heat_score) AS max_heat,
       (SELECT count(*) FROM city_rollup) AS official_city_count
FROM wide_places

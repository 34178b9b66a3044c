-- needs: wide_places
SELECT to_json(struct_pack(
    poi_count := count(DISTINCT poi_id), city_count := count(DISTINCT city_name),
    province_count := count(DISTINCT province),
    free_count := count(*) FILTER (WHERE is_free = 1),
    total_comments := coalesce(sum(comment_count), 0)::BIGINT,
    avg_score := round(avg(comment_score)::DECIMAL(38, 10), 2)::DOUBLE,
    avg_heat := round(avg(heat_score)::DECIMAL(38, 10), 2)::DOUBLE))::VARCHAR AS payload
FROM wide_places

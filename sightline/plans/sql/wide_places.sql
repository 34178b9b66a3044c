-- The wide place table: one row per poi_id of poi_base.
WITH base AS (
    SELECT poi_id, region_id, city_id, trim(poi_name) AS poi_name, trim(city_name) AS city_name,
           trim(district_name) AS district_name, trim(region_name) AS region_name, price,
           is_free, has_video, trim(sight_level) AS sight_level, latitude, longitude,
           distance_km, trim(distance_level) AS distance_level,
           trim(short_feature) AS short_feature,
           row_number() OVER (PARTITION BY poi_id
                              ORDER BY region_id ASC NULLS LAST, updated_at DESC) AS rn
    FROM poi_base
), review AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY poi_id
                 ORDER BY stat_date DESC, comment_count DESC NULLS LAST,
                          heat_score DESC NULLS LAST) AS rn
        FROM poi_comment_daily) WHERE rn = 1
), tag_rows AS (
    SELECT poi_id, trim(part) AS tag
    FROM (SELECT poi_id,
                 unnest(regexp_split_to_array(
                     regexp_replace(tag_name, '[\[\]''"]', '', 'g'), '[|，,/、；;]')) AS part
          FROM poi_tag_relation)
    WHERE trim(part) <> ''
), tags AS (
    SELECT poi_id, list_sort(list(DISTINCT tag)) AS tags FROM tag_rows GROUP BY poi_id
), joined AS (
    SELECT b.*, c.province_name AS province, try_cast(trim(b.price) AS DOUBLE) AS price_num,
           coalesce(t.tags, []::VARCHAR[]) AS tag_arr,
           r.comment_score, r.comment_count, r.heat_score, r.score_level, r.heat_level
    FROM base b
    LEFT JOIN review r ON r.poi_id = b.poi_id
    LEFT JOIN tags t ON t.poi_id = b.poi_id
    LEFT JOIN city_dim c ON c.city_id = b.city_id
    WHERE b.rn = 1
)
SELECT poi_id, poi_name, province, city_name, district_name, region_name,
       price_num AS price, is_free, has_video, sight_level, latitude, longitude, distance_km,
       distance_level, comment_score, comment_count, heat_score, score_level, heat_level,
       array_to_string(tag_arr, '|') AS tag_list, CAST(len(tag_arr) AS INTEGER) AS tag_count,
       short_feature,
       CASE WHEN price_num <= 0 THEN '0元免费' WHEN price_num < 100 THEN '0-100元'
            WHEN price_num < 250 THEN '100-250元' ELSE '250元以上' END AS price_level,
       CASE WHEN len(list_filter(tag_arr, lambda x: contains(x, '亲子同乐') OR contains(x, '遛娃宝藏地'))) > 0
            THEN 1 ELSE 0 END AS is_kid,
       CASE WHEN len(list_filter(tag_arr, lambda x: contains(x, '夜'))) > 0 THEN 1 ELSE 0 END AS is_night_tour
FROM joined

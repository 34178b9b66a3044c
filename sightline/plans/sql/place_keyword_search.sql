-- needs: wide_places
WITH t AS (
    SELECT poi_id, poi_name, heat_score,
           CASE WHEN coalesce(poi_name, '') = '古镇' THEN 0
                WHEN contains(coalesce(poi_name, ''), '古镇') THEN 1
                WHEN contains(lower(concat_ws(' ', coalesce(poi_name, ''), coalesce(province, ''),
                         coalesce(city_name, ''), coalesce(region_name, ''), coalesce(tag_list, ''),
                         coalesce(short_feature, ''))), lower('古镇')) THEN 2 END AS tier
    FROM wide_places)
SELECT row_number() OVER (ORDER BY tier, heat_score DESC NULLS LAST, poi_id) AS hit_rank,
       poi_id, poi_name, tier::INTEGER AS tier
FROM t WHERE tier IS NOT NULL
ORDER BY hit_rank LIMIT 20

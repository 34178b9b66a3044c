-- needs: wide_places
SELECT CASE WHEN trim(distance_level) IN ('0-5km', '步行可达') THEN '市中心'
            WHEN trim(distance_level) IN ('5-10km', '10-20km', '城区周边') THEN '近郊'
            WHEN trim(distance_level) IN ('20-50km', '50km+', '50km以上', '城市外延', '跨城目的地') THEN '远郊'
            ELSE '未知距离' END AS distance_level,
       count(*) AS poi_count
FROM wide_places GROUP BY 1

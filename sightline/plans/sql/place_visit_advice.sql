-- needs: place_forecast, wide_places
SELECT r.poi_id, w.city_name, r.rain AS max_forecast_rain,
       CASE WHEN w.is_night_tour = 1 THEN '天黑后去' WHEN w.heat_score >= 7 THEN '开门就去'
            ELSE '全天可去' END AS visit_window,
       CASE WHEN r.rain >= 10 AND contains(coalesce(w.tag_list, ''), '馆') THEN '室内参观'
            WHEN r.rain >= 10 THEN '改天再去' WHEN r.rain > 0 THEN '带伞' ELSE '无需准备' END AS rain_plan,
       CASE WHEN w.is_kid = 1 THEN '带孩子的家庭' WHEN w.is_night_tour = 1 THEN '晚上出门的人'
            WHEN w.is_free = 1 THEN '预算少的人' ELSE '所有人' END AS audience
FROM (SELECT poi_id, max(precipitation) AS rain FROM place_forecast GROUP BY poi_id) r
JOIN wide_places w ON w.poi_id = r.poi_id

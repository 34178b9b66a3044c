-- needs: flow_clean
-- Unrounded per-city flow statistics.
WITH s AS (
    SELECT city_name, avg(flow) AS avg_flow, stddev_pop(flow) AS flow_std,
           coalesce(avg(flow) FILTER (WHERE is_holiday = 1), 0) AS holiday,
           coalesce(avg(flow) FILTER (WHERE is_holiday = 0), 0) AS normal,
           coalesce(avg(flow) FILTER (WHERE precipitation > 0), 0) AS rainy,
           coalesce(avg(flow) FILTER (WHERE precipitation <= 0), 0) AS sunny,
           count(DISTINCT poi_id) AS poi_count, count(*) AS record_count
    FROM flow_clean GROUP BY city_name)
SELECT city_name, avg_flow, flow_std,
       CASE WHEN normal > 0 THEN (holiday - normal) / normal ELSE 0 END AS holiday_lift_ratio,
       CASE WHEN sunny > 0 THEN (sunny - rainy) / sunny ELSE 0 END AS rain_drop_ratio,
       CASE WHEN avg_flow > 0 THEN flow_std / avg_flow ELSE 0 END AS flow_cv,
       poi_count, record_count
FROM s

-- needs: flow_clean
SELECT city_name, date, sum(flow) AS total_flow, count(DISTINCT poi_id) AS poi_count,
       count(*) AS row_count
FROM flow_clean GROUP BY city_name, date

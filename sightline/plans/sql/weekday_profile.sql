-- needs: flow_clean
WITH m AS (
    SELECT city_name, weekday, avg(flow) AS m FROM flow_clean
    WHERE weekday > 0 AND trim(city_name) <> '' GROUP BY city_name, weekday),
b AS (SELECT city_name, avg(m) AS base FROM m GROUP BY city_name)
SELECT m.city_name, weekday, m / base AS weight
FROM m JOIN b USING (city_name) WHERE base > 0 AND m > 0

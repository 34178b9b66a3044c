-- needs: wide_places
WITH asked AS (
    SELECT r.plan_id, nullif(trim(r.place_name), '') AS t, trim(p.destination) AS c
    FROM plan_requests r LEFT JOIN travel_plans p USING (plan_id)),
matches AS (
    SELECT a.plan_id, w.poi_id, w.heat_score, if(w.poi_name = a.t, 1, 2) + if(w.city_name = a.c, 0, 2) AS tier
    FROM asked a JOIN wide_places w ON (w.poi_name <> '' AND (contains(w.poi_name, a.t) OR contains(a.t, w.poi_name)))
        OR (w.region_name <> '' AND contains(w.region_name, a.t))),
best AS (
    SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY coalesce(tier, 4), heat_score DESC NULLS LAST, poi_id) AS r
    FROM (SELECT plan_id, poi_id, heat_score, coalesce(tier, 4) AS tier FROM matches))
SELECT a.plan_id, b.tier AS match_tier, b.poi_id FROM asked a LEFT JOIN best b ON b.plan_id = a.plan_id AND b.r = 1

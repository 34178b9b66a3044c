WITH p AS (
    SELECT t.plan_id, trim(t.destination) AS city, trim(u.travel_preference) AS pref
    FROM travel_plans t LEFT JOIN app_users u ON u.user_id = t.user_id),
s AS (
    SELECT p.plan_id, g.destination,
           (CASE WHEN coalesce(city, '') <> '' AND contains(g.search_text, city) THEN 3 ELSE 0 END
            + CASE WHEN coalesce(pref, '') <> '' AND contains(g.search_text, pref) THEN 3 ELSE 0 END
            + CASE WHEN coalesce(city, '') <> '' AND contains(g.destination, city) THEN 6 ELSE 0 END)::INTEGER AS score
    FROM p, destination_guides g),
r AS (
    SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY score DESC, destination) AS pos,
           max(score) OVER (PARTITION BY plan_id) AS best
    FROM s)
SELECT plan_id, pos::INTEGER AS pos, destination, score FROM r
WHERE pos <= 5 AND (score > 0 OR best = 0)

-- needs: wide_places
WITH m AS (
    SELECT avg(comment_score) FILTER (WHERE comment_score > 0) AS ms,
           avg(heat_score) FILTER (WHERE heat_score > 0) AS mh FROM wide_places)
SELECT poi_id, coalesce(coalesce(comment_score, 0) >= ms, false) AS high_score,
       coalesce(coalesce(heat_score, 0) >= mh, false) AS high_heat
FROM wide_places, m

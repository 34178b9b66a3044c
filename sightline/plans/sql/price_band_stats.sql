-- needs: wide_places
WITH bands(label, lo, hi) AS (VALUES ('免费', -0.01, 0.01), ('0-100', 0.01, 100.01),
        ('100-250', 100.01, 250.01), ('250+', 250.01, 1e308)),
banded AS (
    SELECT b.label, w.poi_id, CASE WHEN w.comment_score > 0 THEN w.comment_score END AS s,
           CASE WHEN w.heat_score > 0 THEN w.heat_score END AS h
    FROM bands b LEFT JOIN wide_places w
      ON coalesce(w.price, 0) > b.lo AND coalesce(w.price, 0) <= b.hi)
SELECT label, count(poi_id) AS poi_count, coalesce(min(s), 0) AS min_score,
       coalesce(max(s), 0) AS max_score, coalesce(quantile_cont(s, 0.5), 0) AS median_score,
       coalesce(avg(h), 0) AS avg_heat
FROM banded GROUP BY label

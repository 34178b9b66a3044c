-- needs: wide_places
WITH bands(score_band, lo, hi) AS (VALUES ('4.8-5.0', 4.8, 5.01), ('4.5-4.7', 4.5, 4.8),
        ('4.0-4.4', 4.0, 4.5), ('3.5-3.9', 3.5, 4.0), ('3.0以下', -1.0, 3.5))
SELECT b.score_band, count(w.poi_id) AS poi_count
FROM bands b LEFT JOIN wide_places w
  ON coalesce(w.comment_score, 0) >= b.lo AND coalesce(w.comment_score, 0) < b.hi
GROUP BY b.score_band

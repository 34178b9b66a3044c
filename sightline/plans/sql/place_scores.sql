-- needs: wide_places
WITH v AS (
    SELECT *, greatest(coalesce(comment_score, 0), 0) AS s, greatest(coalesce(heat_score, 0), 0) AS h,
           greatest(coalesce(comment_count, 0), 0) AS n, greatest(coalesce(price, 0), 0) AS p,
           trim(coalesce(distance_level, '')) AS d
    FROM wide_places),
k AS (
    SELECT poi_id, province, least(1, 0.42 * s / 5 + 0.33 * h / 10 + least(ln(1 + n) / 10, 0.25)) AS quality_score,
           0.76 * (CASE WHEN d IN ('0-5km', '步行可达') THEN 0.12 WHEN d IN ('5-10km', '10-20km', '城区周边') THEN 0.08 ELSE 0 END
                   + if(s >= 4.5, 0.16, 0) + if(h >= 7, 0.12, 0) + if(n >= 500, 0.1, 0) + if(is_free = 1, 0.08, 0)
                   + CASE sight_level WHEN '5A' THEN 0.08 WHEN '4A' THEN 0.05 ELSE 0 END)
           + 0.24 * least(1, 0.55 * s / 5 + 0.25 * h / 10 + least(ln(1 + n) / 10, 0.2)) AS appeal_score,
           round(0.45 * h + 8 * s + least(n, 50000) / 5000 + if(p = 0, 3, greatest(0, 2 - p / 180)), 4) AS composite_score
    FROM v)
SELECT *, if(province IS NULL, NULL, row_number() OVER (
    PARTITION BY province ORDER BY composite_score DESC, poi_id)) AS province_rank
FROM k

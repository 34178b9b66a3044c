-- needs: comment_profiles
SELECT segment_name, count(*) AS user_count,
       round(avg(active_score)::DECIMAL(38, 10), 1)::DOUBLE AS avg_active_score
FROM comment_profiles GROUP BY segment_name

-- needs: interaction_matrix
SELECT count(DISTINCT user_id) AS user_count, count(DISTINCT poi_id) AS poi_count,
       count(*) AS rating_count, count(*) >= 10 AS enough
FROM interaction_matrix

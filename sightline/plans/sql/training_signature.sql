WITH f AS (SELECT count(*) AS fav_count, max(created_at) AS fav_max FROM favorite_events),
c AS (SELECT count(*) AS comment_count, max(created_at) AS comment_max FROM poi_comments)
SELECT fav_count, fav_max, comment_count, comment_max,
       fav_count::VARCHAR || '|' || coalesce(strftime(fav_max, '%Y-%m-%d %H:%M:%S'), '') || '|' ||
       comment_count::VARCHAR || '|' || coalesce(strftime(comment_max, '%Y-%m-%d %H:%M:%S'), '') AS signature
FROM f, c

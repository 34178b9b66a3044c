-- needs: wide_places
WITH words AS (SELECT DISTINCT kind, topic, trim(word) AS word, effect FROM theme_words WHERE trim(word) <> ''),
texts AS (
    SELECT poi_id, concat(coalesce(poi_name, ''), ' ', coalesce(city_name, ''), ' ', coalesce(province, ''), ' ',
        coalesce(region_name, ''), ' ', coalesce(tag_list, ''), ' ', coalesce(short_feature, ''), ' ',
        coalesce(sight_level, '')) AS place_text
    FROM wide_places),
hits AS (
    SELECT poi_id, kind, topic, count(*) FILTER (effect = 1 AND contains(place_text, word)) AS good,
           count(*) FILTER (effect = -1 AND contains(place_text, word)) AS bad
    FROM texts, words GROUP BY ALL)
SELECT poi_id, kind, topic, good, bad, CASE WHEN kind = 'preference' THEN 7 * good
       ELSE if(good > 0, 26 + 9 * good, -34) - 14 * bad END AS fit
FROM hits

-- needs: wide_places
WITH p AS (
    SELECT poi_id, city_name, list_distinct(string_split(tag_list, '|')) AS tags FROM wide_places
    WHERE city_name IS NOT NULL AND tag_list <> ''),
pairs AS (
    SELECT a.poi_id AS source_poi_id, b.poi_id AS target_poi_id,
           list_sort(list_intersect(a.tags, b.tags)) AS common,
           len(list_distinct(list_concat(a.tags, b.tags))) AS n_union
    FROM p a JOIN p b ON a.city_name = b.city_name AND a.poi_id <> b.poi_id),
j AS (
    SELECT source_poi_id, target_poi_id, len(common) / n_union AS jaccard,
           array_to_string(common[1:6], '、') AS shared_tags
    FROM pairs WHERE len(common) > 0)
SELECT source_poi_id, sim_rank::INTEGER AS sim_rank, target_poi_id, jaccard, shared_tags FROM (
    SELECT *, row_number() OVER (PARTITION BY source_poi_id ORDER BY jaccard DESC, target_poi_id) AS sim_rank
    FROM j)
WHERE sim_rank <= 8

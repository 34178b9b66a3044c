-- needs: wide_places
SELECT CASE WHEN coalesce(price, 0) <= 0 THEN '免费' WHEN coalesce(price, 0) <= 50 THEN '50元以内'
            WHEN coalesce(price, 0) <= 100 THEN '50-100元' ELSE '100元以上' END AS price_bin,
       count(*) AS poi_count
FROM wide_places GROUP BY 1

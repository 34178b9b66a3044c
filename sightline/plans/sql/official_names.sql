-- Every official city name and alias with its official city and province.
SELECT n.city_name AS name, coalesce(n.parent_city, n.city_name) AS official,
       o.province_name AS official_province
FROM city_dim n JOIN city_dim o
  ON o.city_name = coalesce(n.parent_city, n.city_name) AND o.parent_city IS NULL

-- needs: place_forecast, city_forecast
SELECT (SELECT count(DISTINCT city_name) FROM city_forecast) AS city_count,
       (SELECT max(forecast_flow) FROM city_forecast) AS max_city_day_flow,
       (SELECT max(forecast_flow) FROM place_forecast) AS max_place_day_flow,
       (SELECT count(*) FROM poi_comments) AS comment_count

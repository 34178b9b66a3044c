-- needs: city_forecast
WITH p AS (SELECT city_name FROM city_forecast ORDER BY forecast_flow DESC, city_name LIMIT 1)
SELECT c.city_name, row_number() OVER (ORDER BY c.forecast_date) AS day_no, c.forecast_date,
       c.forecast_flow
FROM city_forecast c JOIN p USING (city_name)

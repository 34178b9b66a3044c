-- needs: city_forecast
WITH r AS (
    SELECT city_name, forecast_date,
           CASE WHEN max(forecast_flow) OVER (PARTITION BY city_name) = 0 THEN 0.0
                ELSE forecast_flow / max(forecast_flow) OVER (PARTITION BY city_name) END AS ratio
    FROM city_forecast)
SELECT city_name, forecast_date, ratio,
       CASE WHEN ratio > 0.86 THEN 1 WHEN ratio < 0.55 THEN -1 ELSE 0 END AS flow_class
FROM r

-- needs: place_forecast
SELECT * FROM (
    SELECT 'overall' AS scope, row_number() OVER (ORDER BY forecast_flow DESC, poi_id, forecast_date) AS peak_rank,
           poi_id, poi_name, city_name, forecast_date, forecast_flow FROM place_forecast)
WHERE peak_rank <= 10
UNION ALL
SELECT * FROM (
    SELECT 'city_day' AS scope, row_number() OVER (PARTITION BY city_name, forecast_date ORDER BY forecast_flow DESC, poi_id) AS peak_rank,
           poi_id, poi_name, city_name, forecast_date, forecast_flow FROM place_forecast)
WHERE peak_rank <= 12

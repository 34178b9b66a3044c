-- needs: flow_clean
SELECT city_name, weekday, avg(temperature) AS temperature, avg(precipitation) AS precipitation,
       avg(humidity) AS humidity, avg(wind_speed) AS wind_speed
FROM flow_clean GROUP BY city_name, weekday

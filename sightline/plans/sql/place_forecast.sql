-- needs: flow_clean, city_weekday_weather
-- Forecast rows per place and horizon day, before levels.
WITH st AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poi_id ORDER BY date DESC, flow DESC,
        poi_name DESC, city_name DESC, weekday DESC, is_holiday DESC, holiday_name DESC, temperature DESC,
        precipitation DESC, humidity DESC, wind_speed DESC) AS rn
                   FROM flow_clean) WHERE rn = 1),
last AS (SELECT max(date) AS d FROM flow_clean),
days AS (
    SELECT st.*, CAST(last.d + CAST(r.k AS INTEGER) AS DATE) AS fd
    FROM st, last, range(1, 8) r(k)),
f AS (
    SELECT days.poi_id, days.poi_name, days.city_name, fd, isodow(fd) - 1 AS wd,
           CASE WHEN strftime(fd, '%m-%d') IN ('01-01', '05-01', '10-01') THEN 1 ELSE 0 END AS hol,
           coalesce(wx.temperature, days.temperature) AS t,
           coalesce(wx.precipitation, days.precipitation) AS p, days.flow
    FROM days LEFT JOIN city_weekday_weather wx
      ON wx.city_name = days.city_name AND wx.weekday = isodow(fd) - 1)
SELECT poi_id, poi_name, city_name, fd AS forecast_date, wd AS weekday, hol AS is_holiday,
       round_even(t::DECIMAL(38, 10), 1)::DOUBLE AS temperature, round_even(p::DECIMAL(38, 10), 1)::DOUBLE AS precipitation,
       CAST(round_even(CAST(greatest(0, flow
            * CASE WHEN hol = 1 THEN 1.35 ELSE 1 END
            * CASE WHEN wd IN (5, 6) THEN 1.18 ELSE 1 END
            * CASE WHEN p >= 15 THEN 0.72 WHEN p >= 5 THEN 0.84 WHEN p > 0 THEN 0.94 ELSE 1.08 END
            * CASE WHEN t < 0 OR t > 35 THEN 0.92 WHEN t >= 12 AND t <= 28 THEN 1.05 ELSE 1 END) AS DECIMAL(38, 10)), 0)
            AS BIGINT) AS forecast_flow
FROM f

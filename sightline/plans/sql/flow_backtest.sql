-- needs: flow_clean
-- The forecast rule applied anew at every cutoff, to the rows up to it.
WITH last AS (SELECT max(date) AS d, min(date) AS first FROM flow_clean),
cutoffs AS (
    SELECT CAST(d - CAST(7 * r.k AS INTEGER) AS DATE) AS cutoff FROM last, range(1, 500) r(k)
    WHERE d - CAST(7 * r.k AS INTEGER) >= first),
states AS (
    SELECT * FROM (
        SELECT cutoff, f.*, row_number() OVER (PARTITION BY cutoff, poi_id ORDER BY date DESC, flow DESC,
            poi_name DESC, city_name DESC, weekday DESC, is_holiday DESC, holiday_name DESC, temperature DESC,
            precipitation DESC, humidity DESC, wind_speed DESC) AS rn
        FROM cutoffs JOIN flow_clean f ON f.date <= cutoff)
    WHERE rn = 1),
weather AS (
    SELECT cutoff, city_name, weekday, round(avg(temperature)::DECIMAL(38, 10), 4)::DOUBLE AS t,
           round(avg(precipitation)::DECIMAL(38, 10), 4)::DOUBLE AS p
    FROM cutoffs JOIN flow_clean f ON f.date <= cutoff GROUP BY ALL),
actuals AS (SELECT poi_id, date, max(flow) AS actual FROM flow_clean GROUP BY ALL),
f AS (
    SELECT s.cutoff, s.city_name, s.flow, a.actual, isodow(a.date) - 1 AS wd,
           strftime(a.date, '%m-%d') IN ('01-01', '05-01', '10-01') AS hol,
           coalesce(w.t, s.temperature) AS t, coalesce(w.p, s.precipitation) AS p
    FROM states s JOIN actuals a ON a.poi_id = s.poi_id AND a.date > s.cutoff AND a.date <= s.cutoff + 7
    LEFT JOIN weather w ON w.cutoff = s.cutoff AND w.city_name = s.city_name AND w.weekday = isodow(a.date) - 1),
e AS (
    SELECT *, greatest(0, flow * CASE WHEN hol THEN 1.35 ELSE 1 END * CASE WHEN wd IN (5, 6) THEN 1.18 ELSE 1 END
        * CASE WHEN p >= 15 THEN 0.72 WHEN p >= 5 THEN 0.84 WHEN p > 0 THEN 0.94 ELSE 1.08 END
        * CASE WHEN t < 0 OR t > 35 THEN 0.92 WHEN t >= 12 AND t <= 28 THEN 1.05 ELSE 1 END) - actual AS err
    FROM f)
SELECT cutoff, city_name, count(*) AS place_days, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse,
       avg(100 * abs(err) / CASE WHEN actual > 0 THEN actual ELSE 1 END) AS mape
FROM e GROUP BY cutoff, city_name

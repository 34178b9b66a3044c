-- needs: flow_clean
-- Days of a place beyond five median deviations from the median of their weekday.
WITH days AS (
    SELECT poi_id, date, isodow(date) - 1 AS weekday, max(flow) AS flow,
           max(CASE WHEN is_holiday = 1 THEN 1 ELSE 0 END) AS holiday, max(precipitation) AS rain
    FROM flow_clean GROUP BY poi_id, date),
usual AS (
    SELECT *, median(flow) OVER same_day AS usual_flow, count(*) OVER same_day AS dates
    FROM days WINDOW same_day AS (PARTITION BY poi_id, weekday)),
spreads AS (
    SELECT *, median(abs(flow - usual_flow)) OVER (PARTITION BY poi_id, weekday) AS spread
    FROM usual WHERE dates >= 8)
SELECT poi_id, date, weekday, flow, usual_flow, (flow - usual_flow) / spread AS deviation,
       CASE WHEN holiday = 1 THEN 'holiday' WHEN rain >= 15 THEN 'rain' ELSE 'unexplained' END AS cause
FROM spreads WHERE spread > 0 AND abs(flow - usual_flow) > 5 * spread

-- needs: flow_clean
WITH c AS (SELECT date, count(*) AS n FROM flow_clean GROUP BY date),
s1 AS (SELECT date, sum(n) OVER (ORDER BY date) / sum(n) OVER () AS share FROM c),
d1 AS (SELECT date AS d1 FROM s1 ORDER BY abs(share - 0.8), date DESC LIMIT 1),
s2 AS (SELECT date, sum(n) OVER (ORDER BY date) / sum(n) OVER () AS share
       FROM c, d1 WHERE date <= d1),
d2 AS (SELECT date AS d2 FROM s2 ORDER BY abs(share - 0.875), date DESC LIMIT 1)
SELECT date, CASE WHEN date > d1 THEN 'test' WHEN date > d2 THEN 'valid' ELSE 'train' END AS part,
       n AS row_count
FROM c, d1, d2

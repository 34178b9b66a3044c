WITH t AS (SELECT *, trim(item_time) AS tt FROM plan_items),
p AS (
    SELECT *,
        CASE WHEN length(tt) >= 5 AND substr(tt, 3, 1) = ':' THEN substr(tt, 1, 2)
             WHEN contains(tt, ':') THEN split_part(tt, ':', 1) END AS h_txt,
        CASE WHEN length(tt) >= 5 AND substr(tt, 3, 1) = ':' THEN substr(tt, 4, 2)
             WHEN contains(tt, ':') THEN substr(tt, strpos(tt, ':') + 1, 2) END AS m_txt
    FROM t),
n AS (
    SELECT *, CASE WHEN tt <> '' AND try_cast(trim(h_txt) AS INTEGER) IS NOT NULL
                        AND try_cast(trim(m_txt) AS INTEGER) IS NOT NULL
                   THEN lpad(greatest(0, least(23, try_cast(trim(h_txt) AS INTEGER)))::VARCHAR, 2, '0') || ':' ||
                        lpad(greatest(0, least(59, try_cast(trim(m_txt) AS INTEGER)))::VARCHAR, 2, '0')
                   ELSE '09:00' END AS norm
    FROM p)
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY day_no, norm, item_id) AS pos,
       item_id, day_no, norm AS item_time, item_type, title
FROM n

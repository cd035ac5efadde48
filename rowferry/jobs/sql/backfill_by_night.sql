WITH nights(night) AS (VALUES (DATE '2024-09-30'), (DATE '2024-10-01')),
lines AS (
    SELECT night, t_order_id, t_order_id <> ''
        AND NOT EXISTS (FROM target_row WHERE target_table = 'opitemrece' AND key1 = t_order_id) AS missing
    FROM t_order
    JOIN t_visit USING (t_visit_id)
    JOIN nights ON order_date_time::DATE IN (night, (night + INTERVAL 543 YEAR)::DATE)
    WHERE f_order_status_id <> '3'
)
SELECT
    night,
    count(t_order_id) AS source_rows,
    (SELECT count(*) FROM target_row WHERE target_table = 'opitemrece' AND row_date = night) AS target_rows,
    count(*) FILTER (missing) AS missing_rows,
    missing_rows AS inserted
FROM nights LEFT JOIN lines USING (night)
GROUP BY night

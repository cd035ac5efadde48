WITH due AS (
    SELECT gregorian_time::DATE AS day, count(*) AS lines, count(*) FILTER (missing) AS missing_lines,
        sum(line_amount) FILTER (missing) AS missing_sum
    FROM (
        SELECT *, NOT EXISTS (FROM target_row WHERE target_table = 'opitemrece' AND key1 = t_order_id) AS missing
        FROM live_orders SEMI JOIN t_visit USING (t_visit_id)
    )
    GROUP BY day
), held AS (
    SELECT row_date, count(*) AS copies FROM target_row WHERE target_table = 'opitemrece' GROUP BY row_date
)
SELECT coalesce(day, row_date) AS charge_date, coalesce(lines, 0) AS source_rows, coalesce(copies, 0) AS target_rows,
    coalesce(missing_lines, 0) AS missing_rows, coalesce(missing_sum, 0) AS missing_amount
FROM due FULL JOIN held ON day IS NOT DISTINCT FROM row_date

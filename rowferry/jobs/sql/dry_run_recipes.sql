WITH offered AS (
    SELECT 'ovst' AS table_name, vn AS part1, NULL::VARCHAR AS part2
    FROM visits WHERE year(visit_begin_visit_time) = 2024 AND f_visit_status_id <> '4'
    UNION ALL
    SELECT 'ovstdiag', vn, replace(diag_icd10_number, '.', '')
    FROM t_diag_icd10 JOIN visits ON t_visit_id = diag_icd10_vn WHERE year(visit_begin_visit_time) = 2024
    UNION ALL
    SELECT 'ipt', t_visit_id, NULL FROM t_visit WHERE f_visit_type_id = '1' AND year(visit_begin_admit_date_time) = 2024
    UNION ALL
    SELECT 'opitemrece', t_order_id, NULL
    FROM live_orders JOIN t_visit USING (t_visit_id) WHERE year(order_date_time) IN (2024, 2567)
    UNION ALL
    SELECT 'lab_head', t_order_id, NULL
    FROM live_orders JOIN t_visit USING (t_visit_id) WHERE year(order_date_time) = 2024 AND item_group = '2'
), missing AS (
    FROM offered WHERE part1 <> ''
    EXCEPT
    SELECT target_table, key1, if(target_table = 'ovstdiag', key2, NULL) FROM target_row
)
SELECT name AS table_name,
    (SELECT count(*) FROM offered WHERE offered.table_name = name) AS source_rows,
    (SELECT count(*) FROM target_row WHERE target_table = name AND year(row_date) = 2024) AS target_rows,
    (SELECT count(*) FROM missing WHERE missing.table_name = name) AS missing_rows
FROM unnest(['ovst', 'ovstdiag', 'ipt', 'opitemrece', 'lab_head']) names(name)

WITH ordered AS (
    SELECT t_order_id, t_visit_id, order_verify_date_time,
        NOT EXISTS (FROM target_row WHERE target_table = 'lab_head' AND key1 = t_order_id) AS header_new
    FROM live_orders JOIN t_visit USING (t_visit_id)
    WHERE year(order_date_time) = 2024 AND item_group = '2' AND t_order_id <> ''
), added AS (
    SELECT t_order_id, t_visit_id, count(DISTINCT [test_code, if(test_code IS NULL, test, NULL)]) AS results
    FROM tested_results
    WHERE NOT EXISTS (
        FROM target_row WHERE target_table = 'lab_order' AND key1 = t_order_id AND key2 IS NOT DISTINCT FROM test_code
    )
    GROUP BY ALL
)
SELECT t_order_id AS hos_guid,
    if(
        header_new,
        coalesce((SELECT last_id FROM marks WHERE target_table = 'lab_head'), 0)
            + row_number() OVER (PARTITION BY header_new ORDER BY order_verify_date_time, t_order_id),
        (SELECT min(row_id) FROM target_row WHERE target_table = 'lab_head' AND key1 = t_order_id)
    ) AS lab_order_number,
    header_new, coalesce(results, 0) AS results_added
FROM ordered LEFT JOIN added USING (t_order_id, t_visit_id)

WITH chosen AS (
    SELECT DISTINCT ON (t_order_id, test_code, if(test_code IS NULL, test, NULL)) r.*
    FROM tested_results r JOIN live_orders USING (t_order_id, t_visit_id) JOIN t_visit USING (t_visit_id)
    WHERE year(order_date_time) = 2024 AND NOT EXISTS (
        FROM target_row WHERE target_table = 'lab_order' AND key1 = t_order_id AND key2 IS NOT DISTINCT FROM test_code
    )
    ORDER BY record_date_time, r.b_item_id, b_item_lab_result_id, result_lab_value, result_lab_normal_flag,
        result_lab_active, default_values, r.user_record_id
), mapped AS (
    SELECT t_order_id AS hos_guid, test AS specimen_code, test_code AS lab_items_code,
        (SELECT min(row_id) FROM target_row WHERE target_table = 'lab_head' AND key1 = t_order_id) AS lab_order_number,
        result_lab_value AS lab_order_result, if(result_lab_value <> '', 'Y', 'N') AS confirm,
        coalesce(list_position(['L', 'H', 'LL', 'HH'], result_lab_normal_flag), 0) + 1 AS lab_result_status,
        if(lab_result_status > 3, 'Y', NULL) AS critical_result
    FROM chosen
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped

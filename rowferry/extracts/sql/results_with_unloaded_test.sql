SELECT t_order_id, test_code AS lab_items_code, test, result_lab_value
FROM tested_results
WHERE NOT EXISTS (
    FROM target_row
    WHERE target_table = 'lab_order' AND key1 IS NOT DISTINCT FROM t_order_id AND key2 IS NOT DISTINCT FROM test_code
)

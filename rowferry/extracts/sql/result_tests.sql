SELECT t_order_id, b_item_id, b_item_lab_result_id, test, coalesce(
    (SELECT nullif(value, '') FROM codes WHERE list = 'result_name' AND code = b_item_lab_result_id),
    (SELECT nullif(value, '') FROM codes WHERE list = 'item_name' AND code = b_item_id)
) AS test_name
FROM tested_results

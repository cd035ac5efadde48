SELECT t_order_id, o.b_item_id AS ordered_item, r.b_item_id AS resulted_item, result_lab_value AS lab_order_result,
    order_verify_date_time::DATE AS laborder_date, record_date_time AS update_datetime,
    if(result_lab_normal_flag IN ('L', 'H'), 'Y', NULL) AS abnormal_result,
    if(result_lab_normal_flag IN ('LL', 'HH'), 'Y', NULL) AS critical_result
FROM t_result_lab r JOIN live_orders o USING (t_order_id, t_visit_id)

SELECT t_order_id, t_visit_id, o.b_item_id AS ordered_item, order_date_time, r.b_item_id, result_lab_value
FROM t_result_lab r JOIN t_order o USING (t_order_id, t_visit_id)

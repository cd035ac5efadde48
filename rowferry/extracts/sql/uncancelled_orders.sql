SELECT t_order_id, t_visit_id, f_order_status_id FROM live_orders

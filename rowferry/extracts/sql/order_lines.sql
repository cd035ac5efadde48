SELECT t_order_id, t_visit_id, b_item_id, order_date_time, order_qty, order_price FROM t_order

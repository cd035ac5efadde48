SELECT t_order_id, (SELECT min(order_no) FROM batch_items WHERE item = t_order_id) AS order_no FROM t_order

SELECT t_order_id, order_date_time FROM t_order WHERE year(order_date_time) IN (2024, 2567)

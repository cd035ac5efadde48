SELECT t_visit_id, order_type, order_date_time, item_count, amount, staff_id FROM order_batches

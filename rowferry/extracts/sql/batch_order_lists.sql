SELECT t_visit_id, order_type, order_date_time, order_ids FROM order_batches

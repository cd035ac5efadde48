SELECT record_date_time, t_billing_id, row_number() OVER (ORDER BY record_date_time, t_billing_id) AS position
FROM t_billing

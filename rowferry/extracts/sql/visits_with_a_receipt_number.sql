SELECT t_visit_id,
    (SELECT min(billing_receipt_number) FROM bills b WHERE b.t_visit_id = v.t_visit_id AND billing_kind = 'receipt')
        AS receipt_number
FROM t_visit v

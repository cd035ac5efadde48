SELECT DISTINCT ON (t_visit_id) t_visit_id, t_visit_payment_id, visit_payment_priority, b_contract_plans_id
FROM t_visit_payment WHERE visit_payment_active = '1' ORDER BY visit_payment_priority, t_visit_payment_id

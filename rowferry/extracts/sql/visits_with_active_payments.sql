SELECT v.t_visit_id, visit_hn, t_visit_payment_id, b_contract_plans_id
FROM t_visit v LEFT JOIN t_visit_payment p ON p.t_visit_id = v.t_visit_id AND visit_payment_active = '1'

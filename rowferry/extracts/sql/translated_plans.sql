SELECT t_visit_payment_id, b_contract_plans_id, pttype FROM coverage

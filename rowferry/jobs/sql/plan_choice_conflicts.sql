WITH choices AS (
    SELECT t_visit_id, first(b_contract_plans_id ORDER BY t_visit_payment_id DESC) AS visit_plan,
        first(b_contract_plans_id ORDER BY visit_payment_priority, t_visit_payment_id) AS charge_plan,
        count(*) AS active_payments
    FROM t_visit_payment SEMI JOIN t_visit USING (t_visit_id) WHERE visit_payment_active = '1' GROUP BY t_visit_id
)
SELECT choices.*, count(t_order_id) AS charge_rows, coalesce(sum(line_amount), 0) AS charge_amount
FROM choices LEFT JOIN live_orders USING (t_visit_id) WHERE visit_plan IS DISTINCT FROM charge_plan GROUP BY ALL

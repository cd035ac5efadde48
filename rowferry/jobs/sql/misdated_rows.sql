WITH due AS (
    SELECT 'opitemrece' AS target_table, t_order_id AS key1, gregorian_time::DATE AS source_date
    FROM live_orders JOIN t_visit USING (t_visit_id)
    UNION ALL
    SELECT if(billing_kind = 'invoice', 'rcpt_debt', 'rcpt_print'), t_billing_id, record_date_time::DATE FROM bills
    UNION ALL
    SELECT 'ipt', t_visit_id, visit_begin_admit_date_time::DATE FROM t_visit WHERE f_visit_type_id = '1'
)
SELECT DISTINCT target_table, key1 AS row_key, source_date, row_date AS stored_date
FROM due JOIN target_row USING (target_table, key1)
WHERE source_date IS NOT NULL AND source_date IS DISTINCT FROM row_date

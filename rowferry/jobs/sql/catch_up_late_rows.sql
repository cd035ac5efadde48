WITH due AS (
    SELECT 'opitemrece' AS target_table, t_order_id AS row_key, gregorian_time::DATE AS row_date
    FROM live_orders JOIN t_visit USING (t_visit_id)
    UNION ALL
    SELECT 'rcpt_debt', t_billing_id, record_date_time::DATE FROM t_billing WHERE billing_kind = 'invoice'
    UNION ALL
    SELECT 'ipt', t_visit_id, visit_begin_admit_date_time::DATE FROM t_visit WHERE f_visit_type_id = '1'
), judged AS (
    SELECT *, EXISTS (FROM target_row t WHERE t.target_table = due.target_table AND key1 = row_key) AS loaded
    FROM due WHERE row_key <> '' AND row_date IS NOT NULL
)
SELECT * EXCLUDE loaded, count(*) FILTER (loaded) OVER (PARTITION BY target_table, row_date) AS loaded_that_day
FROM judged QUALIFY NOT loaded AND loaded_that_day > 0

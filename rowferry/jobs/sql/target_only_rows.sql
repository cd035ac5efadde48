WITH held AS (
    SELECT target_table, key1, count(*) AS copies, sum(amount) AS stored_amount
    FROM target_row WHERE target_table IN ('opitemrece', 'lab_head', 'rcpt_print', 'rcpt_debt') GROUP BY ALL
)
SELECT target_table, key1, CASE
    WHEN coalesce(key1, '') = '' THEN 'no_key'
    WHEN t_order_id IS NULL AND t_billing_id IS NULL THEN 'not_in_source'
    WHEN t_order_id IS NOT NULL AND coalesce(f_order_status_id, '3') = '3' THEN 'cancelled'
END AS reason, copies, stored_amount
FROM held
LEFT JOIN t_order ON t_order_id = if(target_table IN ('opitemrece', 'lab_head'), key1, NULL)
LEFT JOIN t_billing ON t_billing_id = key1
    AND billing_kind = CASE target_table WHEN 'rcpt_print' THEN 'receipt' WHEN 'rcpt_debt' THEN 'invoice' END
WHERE reason IS NOT NULL

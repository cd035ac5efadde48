WITH failures AS (
    SELECT target_table, row_key, count(DISTINCT run_id) AS runs, max(logged_at) AS last_failed_at,
        first(message ORDER BY logged_at DESC, message) AS last_message
    FROM load_error WHERE row_key <> '' GROUP BY ALL
)
SELECT *, CASE
    WHEN EXISTS (FROM target_row t WHERE t.target_table = failures.target_table AND key1 = row_key) THEN 'loaded'
    WHEN CASE target_table
        WHEN 'opitemrece' THEN row_key IN (SELECT t_order_id FROM t_order)
        WHEN 'visit_pttype' THEN row_key IN (SELECT t_visit_payment_id FROM t_visit_payment)
        WHEN 'oapp' THEN row_key IN (SELECT t_patient_appointment_id FROM t_patient_appointment)
        WHEN 'rcpt_debt' THEN row_key IN (SELECT t_billing_id FROM t_billing WHERE billing_kind = 'invoice')
    END THEN 'retry'
    ELSE 'gone'
END AS state
FROM failures

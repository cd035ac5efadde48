SELECT t_billing_id, printf(
    '%07d',
    coalesce((SELECT last_code FROM marks WHERE target_table = 'rcpt_print'), 0)
        + row_number() OVER (ORDER BY record_date_time, t_billing_id)
) AS finance_number
FROM bills
WHERE billing_kind = 'receipt'
    AND NOT EXISTS (FROM target_row WHERE target_table = 'rcpt_print' AND key1 = t_billing_id)

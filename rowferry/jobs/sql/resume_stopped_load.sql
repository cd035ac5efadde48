SELECT t_billing_id AS hos_guid,
    coalesce((SELECT last_id FROM marks WHERE target_table = 'rcpt_debt'), 0)
        + row_number() OVER (ORDER BY record_date_time, t_billing_id) AS debt_id,
    record_date_time::DATE AS debt_date, booked AS amount, if(billing_active = '0', 'ABORT', 'OK') AS status
FROM bills
WHERE billing_kind = 'invoice' AND t_billing_id <> ''
    AND NOT EXISTS (FROM target_row WHERE target_table = 'rcpt_debt' AND key1 = t_billing_id)

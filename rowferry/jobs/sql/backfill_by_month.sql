WITH runs AS (
    SELECT *, date_trunc('month', record_date_time)::DATE AS run_month,
        row_number() OVER (PARTITION BY run_month ORDER BY record_date_time, t_billing_id) AS place,
        count(*) OVER (PARTITION BY run_month, billing_receipt_number) > 1 AS repeated
    FROM bills WHERE billing_kind = 'receipt' AND year(record_date_time) = 2024
)
SELECT t_billing_id AS hos_guid, run_month,
    printf(
        '%07d',
        coalesce((SELECT last_code FROM marks WHERE target_table = 'rcpt_print'), 0)
            + row_number() OVER (ORDER BY run_month, place)
    ) AS finance_number,
    if(repeated, '9:' || place, '99;' || coalesce(nullif(ltrim(billing_receipt_number, '0'), ''), '0')) AS rcpno,
    booked AS bill_amount
FROM runs
WHERE t_billing_id <> '' AND NOT EXISTS (FROM target_row WHERE target_table = 'rcpt_print' AND key1 = t_billing_id)

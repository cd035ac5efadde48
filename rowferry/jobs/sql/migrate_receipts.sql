WITH run AS (
    SELECT *, row_number() OVER (ORDER BY record_date_time, t_billing_id) AS place,
        count(*) OVER (PARTITION BY billing_receipt_number) > 1 AS repeated
    FROM bills WHERE billing_kind = 'receipt' AND year(record_date_time) = 2024
), mapped AS (
    SELECT t_billing_id AS hos_guid,
        printf(
            '%07d',
            coalesce((SELECT last_code FROM marks WHERE target_table = 'rcpt_print'), 0)
                + row_number() OVER (ORDER BY place)
        ) AS finance_number,
        if(repeated, '9:' || place, '99;' || coalesce(nullif(ltrim(billing_receipt_number, '0'), ''), '0')) AS rcpno,
        if(repeated, 9, 99) AS book_number, if(billing_active = '0', 'ABORT', 'OK') AS status,
        booked AS bill_amount, date_trunc('second', record_date_time) AS bill_date_time,
        (SELECT visit_hn FROM t_visit v WHERE v.t_visit_id = run.t_visit_id) AS hn,
        (SELECT value FROM codes WHERE list = 'pttype' AND code = plan_id) AS pttype,
        (SELECT login FROM logins WHERE staff_id = user_record_id) AS bill_staff
    FROM run LEFT JOIN newest_plans USING (t_visit_id)
    WHERE t_billing_id <> '' AND NOT EXISTS (FROM target_row WHERE target_table = 'rcpt_print' AND key1 = t_billing_id)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped

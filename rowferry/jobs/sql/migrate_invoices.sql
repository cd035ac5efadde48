WITH run AS (
    SELECT *, row_number() OVER (ORDER BY record_date_time, t_billing_id) AS place
    FROM bills WHERE billing_kind = 'invoice' AND year(record_date_time) = 2024
), approval_codes AS (
    SELECT t_visit_payment_id AS t_payment_id,
        first(govoffical_number ORDER BY t_visit_govoffical_plan_id DESC NULLS FIRST, place) AS sss_approval_code
    FROM (
        SELECT t_visit_payment_id, generate_subscripts(approvals, 1) AS place, unnest(approvals, recursive := true)
        FROM t_visit_payment
    )
    WHERE govoffical_type = '1' GROUP BY t_visit_payment_id
), mapped AS (
    SELECT t_billing_id AS hos_guid,
        coalesce((SELECT last_id FROM marks WHERE target_table = 'rcpt_debt'), 0)
            + row_number() OVER (ORDER BY place) AS debt_id,
        lpad(place::VARCHAR, 7, '0') AS finance_number, record_date_time::DATE AS debt_date,
        if(billing_active = '0', 'ABORT', 'OK') AS status, booked AS amount,
        if(f_visit_type_id = '1', 'IPD', 'OPD') AS pt_type, visit_hn AS hn, vn,
        (SELECT value FROM codes WHERE list = 'pttype' AND code = plan_id) AS pttype, sss_approval_code
    FROM run
    LEFT JOIN (FROM visits LEFT JOIN newest_plans USING (t_visit_id)) USING (t_visit_id)
    LEFT JOIN approval_codes USING (t_payment_id)
    WHERE t_billing_id <> '' AND NOT EXISTS (FROM target_row WHERE target_table = 'rcpt_debt' AND key1 = t_billing_id)
)
-- Every column loses its control characters.
SELECT cast_to_type(regexp_replace(COLUMNS(*)::VARCHAR, (FROM controls), '', 'g'), COLUMNS(*)) FROM mapped

WITH due AS (
    SELECT 'ipt' AS target_table, t_visit_id AS id, visit_begin_admit_date_time::DATE AS day
    FROM t_visit WHERE f_visit_type_id = '1'
    UNION ALL
    SELECT 'oapp', t_patient_appointment_id, record_date_time::DATE FROM t_patient_appointment
    UNION ALL
    SELECT if(billing_kind = 'invoice', 'rcpt_debt', 'rcpt_print'), t_billing_id, record_date_time::DATE FROM bills
), days AS (
    SELECT target_table, day, count(*) AS total,
        count(*) FILTER (NOT EXISTS (FROM target_row t WHERE t.target_table = due.target_table AND key1 = id))
            AS missing
    FROM due WHERE day IS NOT NULL GROUP BY target_table, day
), marked AS (
    SELECT *, day - 1 IS DISTINCT FROM lag(day) OVER (PARTITION BY target_table ORDER BY day) AS starts_run
    FROM days WHERE missing > 0
)
SELECT target_table, min(day) AS date_from, max(day) AS date_to,
    sum(missing)::BIGINT AS missing_rows, sum(total)::BIGINT AS source_rows
FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY target_table ORDER BY day) AS run FROM marked)
GROUP BY target_table, run

WITH offered AS (
    SELECT 'visit_pttype' AS table_name, t_visit_payment_id AS id, visit_vn IS NULL AS refused
    FROM t_visit_payment JOIN t_visit USING (t_visit_id) WHERE year(visit_begin_visit_time) = 2024
    UNION ALL
    SELECT 'oapp', t_patient_appointment_id, patient_appointment_date IS NULL
    FROM t_patient_appointment WHERE year(record_date_time) = 2024
    UNION ALL
    SELECT if(billing_kind = 'receipt', 'rcpt_print', 'rcpt_debt'), t_billing_id, visit_hn IS NULL
    FROM bills LEFT JOIN t_visit USING (t_visit_id) WHERE year(record_date_time) = 2024
), judged AS (
    SELECT *, id <> '' AND NOT EXISTS (FROM target_row WHERE target_table = table_name AND key1 = id) AS missing
    FROM offered
), per_table AS (
    SELECT table_name, count(id) AS source_rows, count(*) FILTER (missing) AS missing_rows,
        count(*) FILTER (missing AND NOT refused) AS inserted, count(*) FILTER (missing AND refused) AS failed,
        0::BIGINT AS errors, if(failed > 0, 'partial', 'ok') AS status
    FROM unnest(['visit_pttype', 'oapp', 'rcpt_print', 'rcpt_debt']) names(table_name)
    LEFT JOIN judged USING (table_name)
    GROUP BY table_name
    UNION ALL
    SELECT 'iptoprt', NULL, NULL, NULL, NULL, 1, 'error'
)
FROM per_table
UNION ALL
SELECT 'TOTAL', sum(COLUMNS(* EXCLUDE (table_name, status)))::BIGINT, NULL FROM per_table

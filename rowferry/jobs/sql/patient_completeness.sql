WITH patients AS (
    SELECT t_patient_id,
        bool_or(EXISTS (FROM target_row WHERE target_table = 'patient' AND key1 = patient_hn AND key1 <> ''))
            AS registered
    FROM t_person WHERE t_patient_id <> '' GROUP BY t_patient_id
), due AS (
    SELECT t_patient_id, 'ipt' AS kind, t_visit_id AS id FROM t_visit WHERE f_visit_type_id = '1'
    UNION ALL SELECT t_patient_id, 'oapp', t_patient_appointment_id FROM t_patient_appointment
    UNION ALL SELECT t_patient_id, 'opitemrece', t_order_id FROM live_orders JOIN t_visit USING (t_visit_id)
), judged AS (
    SELECT *, NOT EXISTS (FROM target_row WHERE target_table = kind AND key1 = id) AS missing FROM due
)
SELECT t_patient_id, registered,
    count(*) FILTER (kind = 'ipt') AS admissions,
    count(*) FILTER (kind = 'ipt' AND missing) AS missing_admissions,
    count(*) FILTER (kind = 'oapp') AS appointments,
    count(*) FILTER (kind = 'oapp' AND missing) AS missing_appointments,
    count(*) FILTER (kind = 'opitemrece') AS charges,
    count(*) FILTER (kind = 'opitemrece' AND missing) AS missing_charges,
    registered AND count(*) FILTER (missing) = 0 AS complete
FROM patients LEFT JOIN judged USING (t_patient_id) GROUP BY t_patient_id, registered

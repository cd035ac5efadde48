SELECT t_patient_appointment_id,
    't_patient_id=' || coalesce(t_patient_id, 'NULL')
        || ', patient_appointment_date=' || coalesce(patient_appointment_date::VARCHAR, 'NULL')
        || ', patient_appointment_status=' || coalesce(patient_appointment_status, 'NULL') AS key_text
FROM t_patient_appointment s
WHERE NOT EXISTS (
    FROM target_appointment t
    WHERE t.t_patient_id IS NOT DISTINCT FROM s.t_patient_id
        AND t.patient_appointment_date IS NOT DISTINCT FROM s.patient_appointment_date
        AND t.patient_appointment_status::VARCHAR IS NOT DISTINCT FROM s.patient_appointment_status
)

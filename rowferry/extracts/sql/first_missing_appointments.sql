SELECT t_patient_appointment_id, t_patient_id, record_date_time
FROM t_patient_appointment ANTI JOIN target_appointment USING (t_patient_appointment_id)
ORDER BY t_patient_appointment_id LIMIT 200

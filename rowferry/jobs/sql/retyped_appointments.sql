SELECT t_patient_appointment_id, t_patient_id, patient_appointment_date, patient_appointment_clinic, (
    SELECT min(s.t_patient_appointment_id)
    FROM t_patient_appointment s ANTI JOIN target_appointment USING (t_patient_appointment_id)
    WHERE s.t_patient_id = t.t_patient_id AND s.patient_appointment_date = t.patient_appointment_date
        AND s.patient_appointment_clinic = t.patient_appointment_clinic
) AS source_id
FROM target_appointment t ANTI JOIN t_patient_appointment USING (t_patient_appointment_id)

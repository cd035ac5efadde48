WITH cleaned AS (
    SELECT t_patient_appointment_id, record_date_time, patient_appointment_date,
        regexp_replace(
            COLUMNS('^(t_patient_id|patient_appointment(_clinic|_doctor|_status)?)$'),
            (FROM not_windows_874), '', 'g'
        )
    FROM t_patient_appointment ANTI JOIN target_appointment USING (t_patient_appointment_id)
    WHERE year(record_date_time) = 2024
)
SELECT t_patient_appointment_id, t_patient_id, record_date_time, patient_appointment_date, patient_appointment_clinic,
    patient_appointment_doctor, left(patient_appointment, 60) AS patient_appointment,
    try_cast(patient_appointment_status AS INT) AS patient_appointment_status, 'N' AS confirmed
FROM cleaned ANTI JOIN target_appointment USING (t_patient_id, patient_appointment_date, patient_appointment_clinic)
WHERE t_patient_id IS NOT NULL AND patient_appointment_date IS NOT NULL
    AND regexp_full_match(patient_appointment_status, ' *[+-]?[0-9]{1,9} *') IS NOT FALSE
    AND (
        patient_appointment_clinic IS NULL
        OR EXISTS (FROM code_map WHERE list_name = 'clinic' AND match_value = patient_appointment_clinic)
    )
QUALIFY patient_appointment_clinic IS NULL OR t_patient_appointment_id = min(t_patient_appointment_id)
    OVER (PARTITION BY t_patient_id, patient_appointment_date, patient_appointment_clinic)

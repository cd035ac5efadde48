WITH holders AS (
    SELECT t_patient_id, patient_appointment_date, patient_appointment_clinic, min(t_patient_appointment_id) AS holder
    FROM target_appointment GROUP BY ALL
), screened AS (
    SELECT *, CASE
        WHEN t_patient_appointment_id IN (SELECT t_patient_appointment_id FROM target_appointment) THEN 'present'
        WHEN t_patient_id IS NULL OR patient_appointment_date IS NULL THEN 'failed'
        WHEN holder IS NOT NULL THEN 'clash_target'
        WHEN patient_appointment_clinic IS NULL THEN 'inserted'
    END AS verdict
    FROM t_patient_appointment
    LEFT JOIN holders USING (t_patient_id, patient_appointment_date, patient_appointment_clinic)
), raced AS (
    SELECT *, min(t_patient_appointment_id)
        OVER (PARTITION BY verdict, t_patient_id, patient_appointment_date, patient_appointment_clinic) AS winner
    FROM screened
)
SELECT t_patient_appointment_id,
    coalesce(verdict, if(winner = t_patient_appointment_id, 'inserted', 'clash_batch')) AS outcome,
    CASE outcome WHEN 'clash_target' THEN holder WHEN 'clash_batch' THEN winner END AS clashes_with
FROM raced

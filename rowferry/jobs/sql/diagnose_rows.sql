WITH clashing AS (
    SELECT s.*, (
        SELECT min(t.t_patient_appointment_id) FROM target_appointment t
        WHERE t.t_patient_id = s.t_patient_id AND t.patient_appointment_date = s.patient_appointment_date
            AND t.patient_appointment_clinic = s.patient_appointment_clinic
    ) AS holder
    FROM t_patient_appointment s ANTI JOIN target_appointment USING (t_patient_appointment_id)
    WHERE year(record_date_time) = 2024
), charged AS (
    SELECT t_patient_appointment_id, CASE
        WHEN t_patient_id IS NULL THEN ['required', 't_patient_id']
        WHEN patient_appointment_date IS NULL THEN ['required', 'patient_appointment_date']
        WHEN NOT regexp_full_match(patient_appointment_status, ' *[+-]?[0-9]{1,9} *')
            THEN ['type', 'patient_appointment_status', patient_appointment_status]
        WHEN patient_appointment_clinic IS NOT NULL
            AND NOT EXISTS (FROM code_map WHERE list_name = 'clinic' AND match_value = patient_appointment_clinic)
            THEN ['foreign_key', 'patient_appointment_clinic', patient_appointment_clinic]
        WHEN holder IS NOT NULL THEN [
            'unique',
            't_patient_id, patient_appointment_date, patient_appointment_clinic',
            concat_ws(', ', t_patient_id, patient_appointment_date, patient_appointment_clinic),
            holder
        ]
        ELSE ['loads_alone']
    END AS fault
    FROM clashing
)
SELECT t_patient_appointment_id, fault[1] AS reason, fault[2] AS field, fault[3] AS bad_value, fault[4] AS clashes_with
FROM charged

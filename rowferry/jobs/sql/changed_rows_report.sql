WITH source_texts AS (
    SELECT t_patient_appointment_id, [
        t_patient_id, strftime(record_date_time, '%Y-%m-%d %H:%M:%S.%f'), patient_appointment_date::VARCHAR,
        patient_appointment_clinic, patient_appointment_doctor,
        left(regexp_replace(patient_appointment, (FROM not_windows_874), '', 'g'), 60),
        if(
            regexp_full_match(patient_appointment_status, ' *[+-]?[0-9]{1,9} *'),
            patient_appointment_status::INT::VARCHAR, patient_appointment_status
        )
    ] AS source_values
    FROM t_patient_appointment
), target_texts AS (
    SELECT t_patient_appointment_id, [
        t_patient_id, strftime(record_date_time, '%Y-%m-%d %H:%M:%S.%f'), patient_appointment_date::VARCHAR,
        patient_appointment_clinic, patient_appointment_doctor, patient_appointment, patient_appointment_status::VARCHAR
    ] AS target_values
    FROM target_appointment
)
FROM (
    SELECT t_patient_appointment_id,
        unnest([
            't_patient_id', 'record_date_time', 'patient_appointment_date', 'patient_appointment_clinic',
            'patient_appointment_doctor', 'patient_appointment', 'patient_appointment_status'
        ]) AS column_name,
        unnest(source_values) AS source_value, unnest(target_values) AS target_value
    FROM source_texts JOIN target_texts USING (t_patient_appointment_id)
)
WHERE source_value IS DISTINCT FROM target_value

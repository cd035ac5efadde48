SELECT t_patient_appointment_id,
    list_aggregate([coalesce(length(part) || ':' || part, '-') FOR part IN parts], 'string_agg', '|') AS encoded_key,
    't_patient_id=' || coalesce(parts[1], 'NULL') || ', patient_appointment_date=' || coalesce(parts[2], 'NULL')
        || ', patient_appointment_clinic=' || coalesce(parts[3], 'NULL') AS key_text
FROM (
    SELECT *, [t_patient_id, patient_appointment_date::VARCHAR, patient_appointment_clinic] AS parts
    FROM t_patient_appointment
)

SELECT t_patient_appointment_id, t_patient_id, record_date_time, patient_appointment_date, patient_appointment_clinic,
    patient_appointment_doctor, patient_appointment,
    if(regexp_full_match(patient_appointment_status, ' *[+-]?[0-9]{1,9} *'), patient_appointment_status::INT, NULL)
        AS patient_appointment_status,
    'N' AS confirmed
FROM t_patient_appointment

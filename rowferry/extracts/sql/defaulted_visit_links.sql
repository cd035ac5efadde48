SELECT t_patient_appointment_id,
    if(regexp_replace(visit_id_make_appointment, (FROM white_space), '', 'g') <> '', visit_id_make_appointment, '0')
        AS visit_link
FROM t_patient_appointment

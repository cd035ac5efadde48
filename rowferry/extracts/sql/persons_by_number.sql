SELECT t_person_id, t_patient_id, patient_hn FROM t_person WHERE regexp_full_match(patient_hn, '0*[1-9][0-9]{0,8}')

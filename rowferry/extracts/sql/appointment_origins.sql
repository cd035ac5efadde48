SELECT t_patient_appointment_id, visit_id_make_appointment, t_visit_id FROM tied_appointments

SELECT t_visit_id, visit_vn, an, if(f_visit_type_id = '1', an, vn) AS encounter_no FROM visits

SELECT t_visit_id, visit_vn, visit_begin_visit_time, vn FROM visits

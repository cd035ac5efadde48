SELECT t_visit_id, vn, visit_begin_visit_time FROM visits ORDER BY visit_begin_visit_time DESC NULLS LAST, t_visit_id

SELECT t_visit_id, visit_hn, visit_begin_visit_time FROM t_visit WHERE year(visit_begin_visit_time) = 2024

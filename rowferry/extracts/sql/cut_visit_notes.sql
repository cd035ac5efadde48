SELECT t_visit_id, left(visit_dx, 100) AS fitted_text, length(visit_dx)::INT AS full_length FROM t_visit

SELECT t_visit_id, visit_begin_visit_time,
    row_number() OVER (PARTITION BY visit_begin_visit_time::DATE ORDER BY visit_begin_visit_time, t_visit_id) AS oqueue
FROM t_visit WHERE f_visit_status_id <> '4'

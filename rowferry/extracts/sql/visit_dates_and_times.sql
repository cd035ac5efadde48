SELECT t_visit_id, visit_begin_visit_time::DATE AS vstdate, strftime(visit_begin_visit_time, '%H:%M:%S') AS vsttime,
    vstdate + vsttime::TIME AS began
FROM t_visit

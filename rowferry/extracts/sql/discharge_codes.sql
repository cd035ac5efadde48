SELECT t_visit_id, lpad(nullif(trim(f_visit_ipd_discharge_status_id, ' '), ''), 2, '0') AS dchstts,
    lpad(nullif(trim(f_visit_ipd_discharge_type_id, ' '), ''), 2, '0') AS dchtype
FROM t_visit

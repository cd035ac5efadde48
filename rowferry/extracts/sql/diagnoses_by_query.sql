SELECT t_diag_icd10_id, diag_icd10_number, t_visit_id, visit_hn, visit_begin_visit_time::DATE AS vstdate
FROM t_diag_icd10 JOIN t_visit ON t_visit_id = diag_icd10_vn WHERE year(visit_begin_visit_time) = 2024
